"""Whole-table integrity audits, the typed loader with its quarantine, and user deletion.

The database rules (role triggers, unique and foreign keys, column domains,
room capacity) are declared once as data in this module. ``audit_findings``
answers all of them but the capacity together: it reads each table once, counts
the rows of every rule and key in one aggregation, and looks all references up
in one join. Rows are counted before they are shuffled, so a hot id (the lecture
hall in ``class_joins``) reaches the join as one row per task.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.sources.tables import ACCOUNT_KINDS, CLASS_TYPES, ROLES, SCHOOL_TABLES, Tables

# (table, id column, required role, SQL row filter) for id columns that must name a user of a role.
ROLE_RULES = [
    ("teacher_subjects", "teacher_id", "TEACHER", None),
    ("teacher_subjects", "manager_id", "MANAGER", None),
    ("parent_links", "parent_id", "PARENT", None),
    ("parent_links", "student_id", "STUDENT", None),
    ("billing_accounts", "holder_id", "PARENT", "kind IN ('SUPPORT_CREDITS', 'GENERAL_FEE')"),
    ("billing_accounts", "student_id", "STUDENT", "kind = 'GENERAL_FEE'"),
    ("enrollments", "student_id", "STUDENT", None),
]

# (table, key columns, columns compared lower-cased, SQL row filter) of declared unique keys.
UNIQUE_KEYS = [
    ("users", ["user_id"], [], None),
    ("users", ["username"], ["username"], None),
    ("working_hours", ["teacher_id", "day", "time_s"], [], None),
    ("billing_accounts", ["account_id"], [], None),
    ("billing_accounts", ["holder_id"], [], "kind = 'SUPPORT_CREDITS'"),
    ("billing_accounts", ["holder_id", "student_id"], [], "kind = 'GENERAL_FEE'"),
    ("classrooms", ["classroom_id"], [], None),
    ("classrooms", ["name"], ["name"], None),
    ("enrollments", ["classroom_id", "student_id"], [], None),
    ("timetable", ["slot_id"], [], None),
    ("timetable", ["teacher_id", "day", "time_s"], [], None),
    ("timetable", ["teacher_id", "date", "time_s"], [], None),
    ("timetable", ["classroom_id", "day", "time_s"], [], None),
    ("timetable", ["classroom_id", "date", "time_s"], [], None),
    ("class_sessions", ["session_id"], [], None),
    ("class_sessions", ["classroom_id", "class_date", "time_s"], [], None),
    ("cancellations", ["session_id", "user_id"], [], None),
    ("class_joins", ["session_id", "user_id"], [], None),
]

# (table, column, target table, target column, SQL row filter) of foreign keys.
FOREIGN_KEYS = [
    ("teacher_subjects", "teacher_id", "users", "user_id", None),
    ("working_hours", "teacher_id", "users", "user_id", None),
    ("billing_accounts", "holder_id", "users", "user_id", "kind = 'TEACHER_RATE'"),
    ("enrollments", "student_id", "users", "user_id", None),
    ("timetable", "teacher_id", "users", "user_id", None),
    ("cancellations", "user_id", "users", "user_id", None),
    ("class_joins", "user_id", "users", "user_id", None),
    ("enrollments", "classroom_id", "classrooms", "classroom_id", None),
    ("timetable", "classroom_id", "classrooms", "classroom_id", None),
    ("class_joins", "classroom_id", "classrooms", "classroom_id", None),
    ("cancellations", "slot_id", "timetable", "slot_id", None),
    ("class_joins", "slot_id", "timetable", "slot_id", None),
    ("cancellations", "session_id", "class_sessions", "session_id", None),
    ("class_joins", "session_id", "class_sessions", "session_id", None),
]

# Longest allowed text per (table, column), in characters.
LENGTH_LIMITS = {
    ("users", "username"): 40, ("users", "first_name"): 30, ("users", "last_name"): 30, ("users", "country"): 20,
    ("teacher_subjects", "subject"): 30, ("classrooms", "name"): 30, ("timetable", "class_name"): 30,
}
ENUMS = {("users", "role"): ROLES, ("class_joins", "role"): ROLES, ("classrooms", "class_type"): CLASS_TYPES,
         ("billing_accounts", "kind"): ACCOUNT_KINDS}
DAY_COLUMNS = {"timetable", "working_hours"}
TIME_COLUMNS = {"timetable", "working_hours", "class_sessions", "cancellations", "class_joins"}
# Tables the domain audit covers (the loader's quarantine covers every school table).
DOMAIN_AUDIT_TABLES = ("users", "teacher_subjects", "classrooms", "timetable", "working_hours", "billing_accounts",
                       "class_joins")


def domain_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for one table, in the order the loader reports the first failure."""
    rules: list[tuple[str, str, Column]] = []
    for (tab, col), allowed in ENUMS.items():
        if tab == table:
            rules.append((col, "enum", ~F.coalesce(F.col(col).isin(list(allowed)), F.lit(False))))
    for (tab, col), limit in LENGTH_LIMITS.items():
        if tab == table:
            rules.append((col, "too_long", F.length(col) > limit))
    if table in DAY_COLUMNS:
        rules.append(("day", "bad_day", ~F.col("day").between(0, 6)))
    if table in TIME_COLUMNS:
        rules.append(("time_s", "bad_time", ~F.col("time_s").between(0, 86399)))
    if table == "timetable":
        rules.append(("day|date", "day_and_date", F.col("day").isNull() == F.col("date").isNull()))
    return [(c, r, F.coalesce(v, F.lit(False))) for c, r, v in rules]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class Rule(NamedTuple):
    """One rule of a table: what it counts rows by, and when the count is a finding."""

    check: str
    table: str
    name: str  # the column or key as reported
    applies: Column  # the rows it counts
    keys: list[str] = []
    lowered: bool = False  # a text key that is compared lower-cased
    target: str | None = None  # the table that must hold the key
    role: Column | None = None  # the role that the user must have
    broken: str | None = None  # the domain rule that the counted rows break


# Tables that references point to, with their key.
TARGETS = {target: col for _, _, target, col, _ in FOREIGN_KEYS}


def audit_rules(checks: list[str]) -> list[Rule]:
    """The declared rules of the named checks."""
    def complete(cols: list[str], cond: str | None) -> Column:
        return reduce(Column.__and__, [F.col(c).isNotNull() for c in cols], F.expr(cond or "true"))

    rules = [Rule("check_roles", table, col, complete([col], cond), [col], target="users", role=F.lit(role))
             for table, col, role, cond in ROLE_RULES]
    rules.append(Rule("check_roles", "class_joins", "role", F.lit(True), ["user_id"], target="users", role=F.col("role")))
    rules += [Rule("check_unique", table, "|".join(cols), complete(cols, cond), cols, lowered=bool(lowered))
              for table, cols, lowered, cond in UNIQUE_KEYS]
    rules += [Rule("check_foreign_keys", table, col, complete([col], cond), [col], target=target)
              for table, col, target, _, cond in FOREIGN_KEYS]
    rules += [Rule("check_domains", table, col, violated, broken=rule)
              for table in DOMAIN_AUDIT_TABLES for col, rule, violated in domain_rules(table)]
    return [rule for rule in rules if rule.check in checks]


def _entry(number: int, rule: Rule) -> Column:
    """What a row adds to the counts of one rule: its keys as three numbers and a text, or null."""
    text, numbers = rule.role, []
    for col in rule.keys:
        if col == "date" or col == "class_date":
            numbers.append(F.unix_date(col).cast("bigint"))
        elif rule.lowered:
            text = F.lower(col)
        else:
            numbers.append(F.col(col).cast("bigint"))
    numbers += [F.lit(None).cast("bigint")] * (3 - len(numbers))
    return F.when(rule.applies, F.struct(F.lit(number).alias("rule"), *(n.alias(f"k{i}") for i, n in enumerate(numbers)),
                                         (F.lit(None) if text is None else text).cast("string").alias("text")))


def _key_text(rule: Rule) -> Column:
    """The key's values as text, joined with '|'."""
    if rule.lowered:
        return F.col("text")
    return F.concat_ws("|", *((F.date_from_unix_date(F.col(f"k{i}").cast("int")) if col in ("date", "class_date") else F.col(f"k{i}"))
                              .cast("string") for i, col in enumerate(rule.keys)))


def audit_findings(t: Tables, checks: list[str] = ["check_roles", "check_unique", "check_foreign_keys", "check_domains"]) -> DataFrame:
    """(check_name, table_name, name, rule, id, key_value, rows): what breaks the rules of the named checks.

    ``name`` is the column or key. ``id`` is set for roles and references, ``key_value`` for unique keys and ``rule``
    for domains; ``rows`` is the number of rows at fault.
    """
    rules = audit_rules(checks)
    entries = []
    for table in dict.fromkeys(rule.table for rule in rules):
        own = [_entry(i, rule) for i, rule in enumerate(rules) if rule.table == table]
        entries.append(t[table].select(F.inline(F.array(*own))).filter("rule IS NOT NULL"))

    def of_rule(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("rule"))

    counts = (_union(entries).groupBy("rule", "k0", "k1", "k2", "text").agg(F.count("*").alias("rows"))
              .filter((F.col("rows") > 1) | ~of_rule([rule.check == "check_unique" for rule in rules])))
    targets = dict.fromkeys(rule.target for rule in rules if rule.target)
    if targets:
        held = _union([t[name].select(F.lit(name).alias("target"), F.col(TARGETS[name]).alias("k0"),
                                      (F.coalesce("role", F.lit("")) if name == "users" else F.lit("")).alias("actual")) for name in targets])
        held = held.groupBy("target", "k0").agg(F.min("actual").alias("actual"))
        needs_role = of_rule([rule.role is not None for rule in rules])
        counts = (counts.withColumn("target", of_rule([rule.target for rule in rules])).join(held, ["target", "k0"], "left")
                  .filter(F.col("target").isNull() | F.col("actual").isNull() | (needs_role & (F.col("actual") != F.col("text"))))
                  # A joiner may have stated several wrong roles.
                  .withColumn("text", F.when(F.col("target").isNull(), F.col("text")))
                  .groupBy("rule", "k0", "k1", "k2", "text").agg(F.sum("rows").alias("rows")))
    key = F.lit(None).cast("string")
    for i, rule in enumerate(rules):
        if rule.check == "check_unique":
            key = F.when(F.col("rule") == i, _key_text(rule)).otherwise(key)
    return counts.select(of_rule([rule.check for rule in rules]).alias("check_name"), of_rule([rule.table for rule in rules]).alias("table_name"),
                         of_rule([rule.name for rule in rules]).alias("name"), of_rule([rule.broken for rule in rules]).cast("string").alias("rule"),
                         F.when(of_rule([rule.target is not None for rule in rules]), F.col("k0")).alias("id"), key.alias("key_value"), "rows")


def _roles(found: DataFrame) -> DataFrame:
    return found.select("table_name", F.col("name").alias("column_name"), "id", "rows")


def _repeated(found: DataFrame) -> DataFrame:
    return found.select("table_name", F.col("name").alias("key_name"), "key_value", "rows")


def _broken(found: DataFrame) -> DataFrame:
    return found.select("table_name", F.col("name").alias("column_name"), "rule", "rows")


# The columns that each check reports of the common findings.
REPORTS = {"check_roles": _roles, "check_unique": _repeated, "check_foreign_keys": _roles, "check_domains": _broken}


def check_roles(t: Tables) -> DataFrame:
    """(table_name, column_name, id, rows) for ids whose user is missing or has the wrong role."""
    return _roles(audit_findings(t, ["check_roles"]))


def classroom_occupancy(t: Tables) -> DataFrame:
    """Per classroom: distinct enrolled members of any role against capacity."""
    counts = t.enrollments.groupBy("classroom_id").agg(F.countDistinct("student_id").alias("enrolled"))
    return (t.classrooms.select("classroom_id", "max_students").join(counts, "classroom_id", "left")
            .select("classroom_id", "max_students", F.coalesce("enrolled", F.lit(0)).alias("enrolled"))
            .withColumn("free_seats", (F.col("max_students") - F.col("enrolled")).cast("bigint"))
            .withColumn("over_capacity", F.col("enrolled") > F.col("max_students")))


def check_capacity(t: Tables) -> DataFrame:
    """Classrooms holding more distinct members than ``max_students``."""
    return classroom_occupancy(t).filter("over_capacity").select("classroom_id", "max_students", "enrolled")


def check_unique(t: Tables) -> DataFrame:
    """(table_name, key_name, key_value, rows) for declared unique keys held by two or more rows."""
    return _repeated(audit_findings(t, ["check_unique"]))


def check_foreign_keys(t: Tables) -> DataFrame:
    """(table_name, column_name, id, rows) for non-null references to a missing row."""
    return _roles(audit_findings(t, ["check_foreign_keys"]))


def check_domains(t: Tables) -> DataFrame:
    """(table_name, column_name, rule, rows) counting rows that break each column domain rule."""
    return _broken(audit_findings(t, ["check_domains"]))


CHECKS = {
    "check_roles": check_roles,
    "check_capacity": check_capacity,
    "check_unique": check_unique,
    "check_foreign_keys": check_foreign_keys,
    "check_domains": check_domains,
}


def integrity_audit(t: Tables, findings: DataFrame | None = None, over_capacity: DataFrame | None = None) -> DataFrame:
    """(check_name, table_name, findings): the number of violation rows per check and table.

    Findings and overfull rooms that were computed before may be passed.
    """
    findings = audit_findings(t) if findings is None else findings
    rooms = check_capacity(t) if over_capacity is None else over_capacity
    rooms = rooms.select(F.lit("check_capacity").alias("check_name"), F.lit("classrooms").alias("table_name"))
    return (findings.select("check_name", "table_name").unionByName(rooms)
            .groupBy("check_name", "table_name").agg(F.count("*").alias("findings")))


def quarantine_reason(table: str) -> Column:
    """The first domain rule a row of ``table`` breaks, as ``column:rule``, or null."""
    out = F.lit(None).cast("string")
    for col, rule, violated in reversed(domain_rules(table)):
        out = F.when(violated, F.lit(f"{col}:{rule}")).otherwise(out)
    return out


def typed_table(t: Tables, table: str) -> DataFrame:
    """A school table with its quarantine verdict in ``_reason`` and stored quirks normalised (parent 0 -> null)."""
    df = t[table].withColumn("_reason", quarantine_reason(table))
    if table in ("classrooms", "class_sessions"):
        df = df.withColumn("parent_id", F.nullif(F.col("parent_id"), F.lit(0)))
    return df


def load_school_tables(t: Tables) -> DataFrame:
    """(table_name, rows_read, rows_written, rows_quarantined) for the eleven school tables."""
    parts = []
    for table in SCHOOL_TABLES:
        parts.append(typed_table(t, table).agg(
            F.count("*").alias("rows_read"),
            F.count(F.when(F.col("_reason").isNull(), 1)).alias("rows_written"),
            F.count("_reason").alias("rows_quarantined"))
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_written", "rows_quarantined"))
    return _union(parts)


def delete_users(t: Tables, ids: DataFrame) -> DataFrame:
    """Per requested user id: deleted with their working hours, or refused as unknown or still referenced."""
    requested = ids.select("user_id").distinct()
    refs = _union([
        t.teacher_subjects.select(F.col("teacher_id").alias("user_id")),
        t.billing_accounts.filter(F.col("kind") == "TEACHER_RATE").select(F.col("holder_id").alias("user_id")),
        t.enrollments.select(F.col("student_id").alias("user_id")),
        t.timetable.select(F.col("teacher_id").alias("user_id")),
        t.cancellations.select("user_id"),
        t.class_joins.select("user_id"),
    ]).join(requested, "user_id", "left_semi").distinct().withColumn("referenced", F.lit(True))
    known = t.users.select("user_id", F.lit(True).alias("known"))
    hours = t.working_hours.groupBy(F.col("teacher_id").alias("user_id")).agg(F.count("*").alias("hours"))
    df = (requested.join(known, "user_id", "left").join(refs, "user_id", "left")
          .join(hours, "user_id", "left"))
    reason = F.when(F.col("known").isNull(), F.lit("unknown")).when(F.col("referenced"), F.lit("referenced"))
    ok = reason.isNull()
    return df.select("user_id", ok.alias("deleted"), reason.alias("reason"),
                     F.when(ok, F.coalesce("hours", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
                     .alias("hours_removed"))
