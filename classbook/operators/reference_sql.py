"""Plain-SQL statements of what some operators return, used to test them.

Each ``<name>.sql`` beside the operator modules states one operator's result in
standard SQL over the tables as views of the same names, written
independently of the DataFrame code (per-viewer ``OR`` and ``EXISTS``
predicates where the DataFrame code uses unions of equi-joins). Date
parameters appear as ``{{as_of}}`` and are filled in from the job defaults.
"""

from __future__ import annotations

import os

from classbook.plans.config import DEFAULTS

_HERE = os.path.dirname(__file__)

PARAMS = {
    "as_of": "classbook.asOf",
    "session_date": "classbook.sessionDate",
    "catch_up_from": "classbook.catchUpFrom",
    "catch_up_to": "classbook.catchUpTo",
    "stream_from": "classbook.streamFrom",
    "stream_to": "classbook.streamTo",
    "term_start": "classbook.termStart",
    "term_end": "classbook.termEnd",
}


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        lines = [line for line in fh.read().splitlines() if not line.startswith("--")]
    return "\n".join(lines)


def reference_sql(name: str, overrides: dict[str, str] | None = None) -> str:
    """The SQL text of ``<name>.sql`` with its date parameters filled in as DATE literals."""
    text = _read(name)
    for other in available():
        marker = "{{include:" + other + "}}"
        if marker in text:
            text = text.replace(marker, _read(other))
    values = {key: DEFAULTS[conf] for key, conf in PARAMS.items()}
    values.update(overrides or {})
    for key, value in values.items():
        text = text.replace("{{" + key + "}}", f"DATE '{value}'")
    return text
