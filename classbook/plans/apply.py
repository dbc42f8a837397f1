"""Apply decisions: write the changed tables under an output folder.

Sessions, joins and cancellations only grow: their writers add the new rows to
``out_dir`` (see ``classbook.sources.additions``) and leave all else alone.

For the other tables every writer decides all requests first, then writes each
changed table in full to ``out_dir`` (never to the folder it reads from), since
Parquet has no transactions. A reader switches to the new folder once every
table is written; a failed run leaves the old version untouched and can simply
be rerun. Each writer returns its decision frame.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.functions.ids import assign_ids, next_id
from classbook.functions.jsonfields import json_flag, json_id, json_string
from classbook.operators import attendance, billing, booking, integrity, joins, onboarding, stats, timetable
from classbook.plans import config
from classbook.session import checkpoint_dir, same_path
from classbook.sources import requests as R
from classbook.sources.additions import add_rows, with_additions
from classbook.sources.tables import SCHEMAS, SCHOOL_TABLES, Tables, load_tables, table_path

SUPPORT_ROOM_CAPACITY = 1
# The dated fact tables are written partitioned by date, so jobs that filter on a day or a date range
# (the agenda, the counting period, the daily session job) read only the matching folders.
PARTITION_COLUMNS = {"class_sessions": "class_date", "class_joins": "class_date", "cancellations": "class_date"}


def _check_target(tables_dir: str, out_dir: str) -> None:
    if same_path(SparkSession.active(), tables_dir, out_dir):
        raise ValueError("write new table versions to a different folder than the one being read")


def write_tables(out_dir: str, frames: dict[str, DataFrame]) -> None:
    """Write each frame as ``<name>.parquet`` under ``out_dir`` with its declared columns and types."""
    for name, df in frames.items():
        typed = _cast_like(df, name) if name in SCHEMAS else df
        writer = typed.write.mode("overwrite")
        if name in PARTITION_COLUMNS:
            writer = writer.partitionBy(PARTITION_COLUMNS[name])
        writer.parquet(table_path(out_dir, name))


# Declared column defaults, filled in when an appended row leaves the column out.
COLUMN_DEFAULTS = {
    ("users", "active"): True,
    ("billing_accounts", "credits"): None,
    ("classrooms", "max_students"): 1,
    ("timetable", "active"): True,
}
# A SUPPORT_CREDITS account opens with two credits; a TEACHER_RATE row without a pay date was never paid.
KIND_DEFAULTS = {("SUPPORT_CREDITS", "credits"): 2, ("TEACHER_RATE", "last_paid"): dt.date(2000, 1, 1)}


def append_rows(existing: DataFrame, rows: DataFrame, name: str, id_col: str | None = None,
                order: list[str] | None = None) -> DataFrame:
    """``existing`` plus ``rows``: missing columns take their declared default (else null), and when
    ``id_col`` is given and absent from ``rows``, new ids follow the stored maximum in ``order``."""
    filled = rows
    if id_col is not None and id_col not in filled.columns:
        filled = assign_ids(filled, id_col, order or [], next_id(existing, id_col))
    for field in SCHEMAS[name].fields:
        if field.name in filled.columns:
            continue
        value = COLUMN_DEFAULTS.get((name, field.name))
        column = F.lit(value).cast(field.dataType)
        if name == "billing_accounts" and "kind" in filled.columns:
            for (kind, col), default in KIND_DEFAULTS.items():
                if col == field.name:
                    column = F.when(F.col("kind") == kind, F.lit(default).cast(field.dataType)).otherwise(column)
        filled = filled.withColumn(field.name, column)
    return existing.unionByName(_cast_like(filled, name))


def _append(existing: DataFrame, rows: DataFrame) -> DataFrame:
    return existing.unionByName(rows.select(*existing.columns))


def _settle(t: Tables, *names: str) -> Tables:
    """Materialise the named tables into the checkpoint folder, cutting their lineage.

    Each onboarding step decides against the tables the previous step produced;
    without this cut the plans of all earlier steps would be re-planned inside
    every later one.
    """
    checkpoint_dir(t.spark)
    return t.with_frames(**{name: t[name].checkpoint() for name in names})


def _cast_like(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


# Sessions, joins and cancellations

def apply_daily_sessions(spark: SparkSession, tables_dir: str, out_dir: str, day: dt.date | None = None) -> DataFrame:
    """Add the day's sessions (default: ``classbook.sessionDate``): one date's new files, and nothing on a second run."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    day = day or config.conf_date(spark, "classbook.sessionDate")
    return add_rows(t, out_dir, "class_sessions", timetable.materialize_sessions(with_additions(t, out_dir), day))


def apply_catch_up(spark: SparkSession, tables_dir: str, out_dir: str, from_date: dt.date | None = None,
                   to_date: dt.date | None = None) -> DataFrame:
    """Add the sessions missed from ``from_date`` to ``to_date`` (default: the configured catch-up range)."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    new = timetable.catch_up_sessions(with_additions(t, out_dir), from_date or config.conf_date(spark, "classbook.catchUpFrom"),
                                      to_date or config.conf_date(spark, "classbook.catchUpTo"))
    return add_rows(t, out_dir, "class_sessions", new)


def write_attendance_report(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the attendance report sorted by viewer, so one viewer's report is read from few files.

    The ranges also cut by session: a viewer who sees every session has many files, not one large task.
    """
    _check_target(tables_dir, out_dir)
    order = ["viewer_id", "session_id"]
    (attendance.attendance_report(load_tables(spark, tables_dir)).repartitionByRange(*order)
     .sortWithinPartitions(*order).write.mode("overwrite").parquet(table_path(out_dir, "attendance_report")))


def apply_backfill(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Add the sessions of accepted backfill requests."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    decided = timetable.backfill_sessions(t).cache()
    accepted = decided.filter("accepted").join(
        R.parsed_requests(t.api_requests, [R.BACKFILL]).select(
            "request_id", F.col("v")), "request_id")
    slots = accepted.select("request_id", "classroom_id", "teacher_id", "parent_id", "class_date", "time_s",
                            json_id(F.col("v"), "classID").alias("slot_id"))
    stored = with_additions(t, out_dir).class_sessions
    add_rows(t, out_dir, "class_sessions", assign_ids(slots, "session_id", ["request_id"], next_id(stored, "session_id")))
    return decided


def apply_joins(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Add one class_joins row per newly admitted (session, user); stored rows stay unchanged."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    decided = joins.admit_joins(t).cache()
    add_rows(t, out_dir, "class_joins", joins.new_join_rows(t, decided))
    return decided


def apply_cancellations(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Add accepted cancellations, stamped with their request time."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    add_rows(t, out_dir, "cancellations", joins.new_cancellation_rows(t))
    return joins.cancel_sessions(t)


# Bookings and credits

def _with_balances(t: Tables, balances: DataFrame, stamp: DataFrame) -> DataFrame:
    """billing_accounts with SUPPORT_CREDITS ``credits`` replaced from (account_id, credits) and a new updated_at."""
    changed = balances.select("account_id", F.col("credits").alias("new_credits")).join(stamp, "account_id", "left")
    return (t.billing_accounts.join(changed, "account_id", "left")
            .withColumn("credits", F.coalesce("new_credits", "credits"))
            .withColumn("updated_at", F.coalesce("stamp", "updated_at"))
            .select(*SCHEMAS["billing_accounts"].fieldNames()))


def _charged_accounts(t: Tables, charges: DataFrame) -> DataFrame:
    """billing_accounts after the charged bookings among (request_id, parent_id, charged)."""
    charges = charges.filter("charged")
    accounts = billing.support_accounts(t)
    balances = billing.remaining_balances(charges, accounts).join(charges.select("parent_id").distinct(), "parent_id",
                                                                  "left_semi")
    stamp = (charges.join(t.api_requests.select("request_id", "requested_at").dropDuplicates(["request_id"]),
                          "request_id")
             .groupBy("parent_id").agg(F.max("requested_at").alias("stamp"))
             .join(accounts.select("parent_id", "account_id"), "parent_id").select("account_id", "stamp"))
    return _with_balances(t, balances, stamp)


def apply_debits(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the SUPPORT_CREDITS balances left after the one-to-one bookings that could be charged."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    decided = billing.debit_credits(t).cache()
    write_tables(out_dir, {"billing_accounts": _charged_accounts(t, decided)})
    return decided


def apply_bookings(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Append accepted slots (new ids, active unless the request says otherwise) and charge one-to-one credits."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    decided = booking.book_classes(t).cache()
    normal = booking.normalized_bookings(t)
    active = R.parsed_requests(t.api_requests, [R.BOOKING_WEEKLY, R.BOOKING_DATED]).select(
        "request_id", json_flag(F.col("v"), "active").alias("active"))
    slots = (decided.filter("accepted").join(normal, "request_id").join(active, "request_id", "left")
             .select("request_id", "class_name", "day", "date", "time_s", "classroom_id", "teacher_id",
                     F.coalesce("active", F.lit(COLUMN_DEFAULTS[("timetable", "active")])).alias("active")))
    charges = (decided.filter(F.col("charged_parent_id").isNotNull())
               .select("request_id", F.col("charged_parent_id").alias("parent_id"), F.lit(True).alias("charged")))
    write_tables(out_dir, {"timetable": append_rows(t.timetable, slots, "timetable", "slot_id", ["request_id"]),
                           "billing_accounts": _charged_accounts(t, charges)})
    return decided


def apply_top_ups(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the topped-up SUPPORT_CREDITS balances, stamped with the latest accepted request time."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    decided = billing.top_up_credits(t).cache()
    accepted = decided.filter("accepted").join(
        t.api_requests.select("request_id", "requested_at").dropDuplicates(["request_id"]), "request_id")
    per_parent = accepted.groupBy("parent_id").agg(F.max("new_balance").alias("credits"),
                                                   F.max("requested_at").alias("stamp"))
    keyed = per_parent.join(billing.support_accounts(t).select("parent_id", "account_id"), "parent_id")
    write_tables(out_dir, {"billing_accounts": _with_balances(t, keyed.select("account_id", "credits"),
                                                              keyed.select("account_id", "stamp"))})
    return decided


def apply_payroll(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Settle the payroll: accounts with an amount due get the reporting day as last_paid, all others stay as they are."""
    _check_target(tables_dir, out_dir)
    t, day = load_tables(spark, tables_dir), config.as_of(spark)
    payroll = stats.payroll_accounts(t, day).cache()
    paid = payroll.filter("amount > 0").select("account_id", F.lit(day).alias("paid_on"))
    accounts = (t.billing_accounts.join(paid, "account_id", "left").withColumn("last_paid", F.coalesce("paid_on", "last_paid"))
                .select(*SCHEMAS["billing_accounts"].fieldNames()))
    write_tables(out_dir, {"billing_accounts": accounts})
    return payroll.drop("account_id")


def apply_support_accounts(spark: SparkSession, tables_dir: str, out_dir: str, now: dt.datetime | None = None
                           ) -> DataFrame:
    """Open two-credit accounts for parents named in one-to-one sign-ups that have none."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    decided = billing.open_support_accounts(t).cache()
    stamp = F.lit(now).cast("timestamp_ntz") if now else F.lit(config.as_of(spark)).cast("timestamp_ntz")
    rows = decided.filter("opened").select(F.lit("SUPPORT_CREDITS").alias("kind"),
                                           F.col("parent_id").alias("holder_id"),
                                           "credits", stamp.alias("updated_at"))
    write_tables(out_dir, {"billing_accounts": append_rows(t.billing_accounts, rows, "billing_accounts",
                                                           "account_id", ["holder_id"])})
    return decided


def apply_fee_accounts(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Open the missing GENERAL_FEE accounts, paid until ``as_of`` + 2 days."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    as_of = config.as_of(spark)
    decided = billing.open_fee_accounts(t, as_of).cache()
    rows = decided.select(F.lit("GENERAL_FEE").alias("kind"), F.col("parent_id").alias("holder_id"), "student_id",
                          "paid_till", "amount",
                          F.lit(as_of).cast("timestamp_ntz").alias("updated_at"))
    write_tables(out_dir, {"billing_accounts": append_rows(t.billing_accounts, rows, "billing_accounts",
                                                           "account_id", ["holder_id", "student_id"])})
    return decided


# Users, onboarding and classrooms

def _signup_users(t: Tables, decided: DataFrame, role: str | None = None) -> DataFrame:
    """users rows of accepted sign-ups with new ids in request order; the password is not kept."""
    reqs = R.parsed_requests(t.api_requests, R.USER_ROUTES)
    v = F.col("v")
    details = reqs.select("request_id", F.lower(json_string(v, "username")).alias("username"),
                          json_string(v, "firstname").alias("first_name"),
                          json_string(v, "lastname").alias("last_name"),
                          json_string(v, "country").alias("country"))
    accepted = decided.filter("accepted").select("request_id").join(details, "request_id")
    users = assign_ids(accepted, "user_id", ["request_id"], next_id(t.users, "user_id"))
    if role is not None:
        users = users.withColumn("role", F.lit(role))
    return users.withColumn("active", F.lit(True))


def apply_onboarding(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Apply every sign-up in the log, all or nothing per request, and write the changed tables.

    Route groups are applied one after another (accounts, one-to-one students,
    group students, teachers, classrooms), each against the tables the previous
    group produced, so a username or room name claimed by one group is taken
    for the next. Refused requests are kept with their reason in ``signup_rejects``.
    """
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    stamp = F.lit(config.as_of(spark)).cast("timestamp_ntz")
    decisions: dict[str, DataFrame] = {}

    checkpoint_dir(spark)
    registered = onboarding.register_users(t).checkpoint()
    decisions["register_users"] = registered
    new_users = (registered.filter("accepted").select("request_id", "user_id", "role")
                 .join(_signup_users(t, registered).drop("user_id"), "request_id"))
    t = _settle(t.with_frames(users=_append(t.users, _cast_like(new_users, "users"))), "users")

    managers = onboarding.assign_managers(t)
    support = onboarding.onboard_support_students(t).checkpoint()
    decisions["onboard_support_students"] = support
    students = _signup_users(t, support, "STUDENT").checkpoint()
    rooms = (support.filter("accepted").join(managers, "request_id", "left")
             .select("request_id", F.col("room_name").alias("name"),
                     F.lit(SUPPORT_ROOM_CAPACITY).alias("max_students"), "manager_id",
                     F.lit("SUPPORT").alias("class_type"), "parent_id"))
    rooms = assign_ids(rooms, "classroom_id", ["request_id"], next_id(t.classrooms, "classroom_id")).checkpoint()
    links = (support.filter("accepted").join(students, "request_id")
             .select("parent_id", F.col("user_id").alias("student_id")))
    enrolled = rooms.join(students, "request_id").select("classroom_id", F.col("user_id").alias("student_id"))
    credit_rows = (support.filter("accepted").select("parent_id").distinct()
                   .join(billing.support_accounts(t).select("parent_id"), "parent_id", "left_anti")
                   .select(F.lit("SUPPORT_CREDITS").alias("kind"), F.col("parent_id").alias("holder_id"),
                           F.lit(billing.OPENING_CREDITS).alias("credits"), stamp.alias("updated_at")))
    t = _settle(t.with_frames(
        users=_append(t.users, _cast_like(students, "users")),
        parent_links=_append(t.parent_links, links),
        classrooms=_append(t.classrooms, _cast_like(rooms, "classrooms")),
        enrollments=_append(t.enrollments, enrolled),
        billing_accounts=append_rows(t.billing_accounts, credit_rows, "billing_accounts", "account_id",
                                     ["holder_id"])),
        "users", "parent_links", "classrooms", "enrollments", "billing_accounts")

    general = onboarding.onboard_general_students(t).checkpoint()
    decisions["onboard_general_students"] = general
    students = _signup_users(t, general, "STUDENT").checkpoint()
    links = (general.filter("accepted").join(students, "request_id")
             .join(R.parsed_requests(t.api_requests, [R.GENERAL_STUDENT])
                   .select("request_id", json_id(F.col("v"), "parentID").alias("parent_id")), "request_id"))
    fee_rows = links.select(F.lit("GENERAL_FEE").alias("kind"), F.col("parent_id").alias("holder_id"),
                            F.col("user_id").alias("student_id"), "paid_till",
                            F.lit(billing.GROUP_FEE_AMOUNT).alias("amount"), stamp.alias("updated_at"))
    t = _settle(t.with_frames(
        users=_append(t.users, _cast_like(students, "users")),
        parent_links=_append(t.parent_links, links.select("parent_id", F.col("user_id").alias("student_id"))),
        enrollments=_append(t.enrollments, links.select("classroom_id", F.col("user_id").alias("student_id"))),
        billing_accounts=append_rows(t.billing_accounts, fee_rows, "billing_accounts", "account_id",
                                     ["holder_id", "student_id"])),
        "users", "parent_links", "enrollments", "billing_accounts")

    teachers = onboarding.onboard_teachers(t).checkpoint()
    decisions["onboard_teachers"] = teachers
    teacher_users = _signup_users(t, teachers, "TEACHER").checkpoint()
    subjects = (onboarding.assign_subjects(t).join(teacher_users, "request_id")
                .select(F.col("user_id").alias("teacher_id"), "subject", "manager_id"))
    hours = (onboarding.unpivot_working_hours(t).join(teacher_users, "request_id")
             .select(F.col("user_id").alias("teacher_id"), "day", "time_s"))
    t = _settle(t.with_frames(users=_append(t.users, _cast_like(teacher_users, "users")),
                              teacher_subjects=_append(t.teacher_subjects, subjects),
                              working_hours=_append(t.working_hours, hours)),
                "users", "teacher_subjects", "working_hours")

    created = onboarding.create_classrooms(t).checkpoint()
    decisions["create_classrooms"] = created
    new_rooms = (created.filter("accepted").join(
        R.parsed_requests(t.api_requests, [R.CLASSROOM]).select(
            "request_id", json_id(F.col("v"), "managerID").alias("manager_id")), "request_id"))
    new_rooms = assign_ids(new_rooms, "classroom_id", ["request_id"], next_id(t.classrooms, "classroom_id"))
    t = t.with_frames(classrooms=_append(t.classrooms, _cast_like(new_rooms, "classrooms")))

    write_tables(out_dir, {name: t[name] for name in
                           ("users", "parent_links", "classrooms", "enrollments", "billing_accounts",
                            "teacher_subjects", "working_hours")})
    rejects = [decided.filter(~F.col("accepted")).select("request_id", F.lit(name).alias("job"), "reason")
               for name, decided in decisions.items()]
    reduce(DataFrame.unionByName, rejects).write.mode("overwrite").parquet(table_path(out_dir, "signup_rejects"))
    return decisions


def apply_deletions(spark: SparkSession, tables_dir: str, out_dir: str, ids: DataFrame) -> DataFrame:
    """Remove deletable users and their working hours; nothing else changes."""
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    decided = integrity.delete_users(t, ids).cache()
    gone = decided.filter("deleted").select("user_id")
    write_tables(out_dir, {
        "users": t.users.join(gone, "user_id", "left_anti"),
        "working_hours": t.working_hours.join(gone.withColumnRenamed("user_id", "teacher_id"), "teacher_id",
                                              "left_anti")})
    return decided


# Loading, auditing and request tables

def apply_school_load(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write each school table with its declared schema minus quarantined rows, plus the quarantine.

    The quarantine has one row per rejected row: table name, first failing rule and the row as JSON.
    """
    _check_target(tables_dir, out_dir)
    t = load_tables(spark, tables_dir)
    quarantine = []
    for name in SCHOOL_TABLES:
        typed = integrity.typed_table(t, name)
        typed.filter(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(
            table_path(out_dir, name))
        quarantine.append(typed.filter(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("rule"),
            F.to_json(F.struct(*SCHEMAS[name].fieldNames())).alias("row")))
    reduce(DataFrame.unionByName, quarantine).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return integrity.load_school_tables(t)


def apply_integrity_audit(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every check's findings and the per-check, per-table summary."""
    t = load_tables(spark, tables_dir)
    findings, rooms = integrity.audit_findings(t).cache(), integrity.check_capacity(t).cache()
    for name, report in integrity.REPORTS.items():
        report(findings.filter(F.col("check_name") == name)).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    rooms.write.mode("overwrite").parquet(os.path.join(out_dir, "check_capacity"))
    summary = integrity.integrity_audit(t, findings, rooms)
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "integrity_audit"))
    return summary


def apply_request_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write one typed table per route and the quarantine of bodies that are not JSON objects."""
    t = load_tables(spark, tables_dir)
    R.write_route_tables(t.api_requests, os.path.join(out_dir, "routes"), os.path.join(out_dir, "quarantine"))
    return R.request_records(t.api_requests)


def student_signups(t: Tables) -> tuple[Tables, DataFrame]:
    """Accepted one-to-one and group student sign-ups as new STUDENT users, numbered in request order.

    Returns the tables with those users added and (request_id, student_id, parent_id, classroom_id), where
    classroom_id is the requested group room (null for one-to-one students, whose room is created with them).
    One-to-one sign-ups are decided first, and their usernames are taken for the others. The decisions and the
    new users are checkpointed so later plans read them instead of re-planning them.
    """
    checkpoint_dir(t.spark)
    support = onboarding.onboard_support_students(t).filter("accepted").select("request_id", "username").checkpoint()
    taken = t.with_frames(users=t.users.unionByName(support.select("username"), allowMissingColumns=True))
    general = onboarding.onboard_general_students(taken).filter("accepted").select("request_id", "classroom_id").checkpoint()
    parsed = R.parsed_requests(t.api_requests, [R.SUPPORT_STUDENT, R.GENERAL_STUDENT]).select(
        "request_id", json_id(F.col("v"), "parentID").alias("parent_id"))
    accepted = (support.select("request_id").unionByName(general.select("request_id"))
                .join(parsed, "request_id").join(general, "request_id", "left")).checkpoint()
    decided = accepted.select("request_id", F.lit(True).alias("accepted"))
    users = _signup_users(t, decided, "STUDENT").checkpoint()
    rows = accepted.join(users.select("request_id", F.col("user_id").alias("student_id")), "request_id")
    return t.with_frames(users=_append(t.users, _cast_like(users, "users"))), rows
