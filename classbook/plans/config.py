"""Job parameters.

Dates that a job needs (the reporting day, a catch-up range) are read from the
Spark session conf, so a scheduler sets them per run with
``--conf classbook.asOf=2026-12-14``. The defaults describe the Autumn 2026
term the shipped tables cover: the term runs 2026-09-07 to 2026-12-18 and the
log of requests not yet applied starts on 2026-12-14.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

DEFAULTS = {
    "classbook.asOf": "2026-12-14",
    "classbook.termStart": "2026-09-07",
    "classbook.termEnd": "2026-12-18",
    # Daily session job: the day it runs for, and the range of an outage catch-up.
    "classbook.sessionDate": "2026-11-26",
    "classbook.catchUpFrom": "2026-09-07",
    "classbook.catchUpTo": "2026-12-18",
    # Ten-minute session stream: the days its ticks cover.
    "classbook.streamFrom": "2026-12-19",
    "classbook.streamTo": "2026-12-25",
}


def conf_date(spark: SparkSession, key: str) -> dt.date:
    return dt.date.fromisoformat(spark.conf.get(key, DEFAULTS[key]))


def as_of(spark: SparkSession) -> dt.date:
    return conf_date(spark, "classbook.asOf")
