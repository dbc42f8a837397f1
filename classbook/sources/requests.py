"""The raw request log as typed records.

The log may hold a request twice (same ``request_id``, same values); every
reader here collapses those copies first. The route filter is applied before
anything else so that it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classbook.functions.jsonfields import (field_kind, is_object, json_flag, json_id, json_string, object_size,
                                            parse_body)

PARENT_SIGNUP = "/user/insert/parent"
MANAGER_SIGNUP = "/user/insert/manager"
ADMIN_SIGNUP = "/user/insert/admin"
SUPPORT_STUDENT = "/user/insert/student/support"
GENERAL_STUDENT = "/user/insert/student/general"
TEACHER_SIGNUP = "/user/insert/teacher"
ACCOUNT_SIGNUPS = (PARENT_SIGNUP, MANAGER_SIGNUP, ADMIN_SIGNUP)
USER_ROUTES = (*ACCOUNT_SIGNUPS, SUPPORT_STUDENT, GENERAL_STUDENT, TEACHER_SIGNUP)
USER_PREFIX = "/user/insert/"
BOOKING_WEEKLY = "/portal/insert/class/timetable"
BOOKING_DATED = "/portal/insert/class/timetable/support"
BACKFILL = "/portal/insert/class/history"
JOIN = "/portal/join"
CANCEL = "/portal/cancel"
TOPUP = "/portal/topup"
CLASSROOM = "/user/insert/classroom"


def distinct_requests(api_requests: DataFrame, routes: Iterable[str] | None = None,
                      route_prefix: str | None = None) -> DataFrame:
    """One row per ``request_id`` on the given routes (all routes if none are given)."""
    df = api_requests
    if routes is not None:
        df = df.filter(F.col("route").isin(list(routes)))
    if route_prefix is not None:
        df = df.filter(F.col("route").startswith(route_prefix))
    return df.dropDuplicates(["request_id"])


def parsed_requests(api_requests: DataFrame, routes: Iterable[str] | None = None,
                    route_prefix: str | None = None) -> DataFrame:
    """Distinct requests with the body parsed: ``v`` (VARIANT, null if not JSON) and ``is_object``.

    A repeated key is valid JSON, and its last value counts; Spark has a session setting for that.
    """
    api_requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = distinct_requests(api_requests, routes, route_prefix)
    df = df.withColumn("v", parse_body("body"))
    return df.withColumn("is_object", is_object(F.col("v")))


def request_records(api_requests: DataFrame) -> DataFrame:
    """One typed record per request: route, actor, time, whether the body is a JSON object and its key count."""
    df = parsed_requests(api_requests)
    return df.select(
        "request_id", "route", "actor_id", "requested_at", "is_object",
        F.when(F.col("is_object"), object_size("body")).cast("int").alias("field_count"),
    )


RECORD_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("route", T.StringType()),
    T.StructField("actor_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("is_object", T.BooleanType()), T.StructField("field_count", T.IntegerType()),
])

_ACCOUNT = [("username", "string"), ("firstname", "string"), ("lastname", "string"), ("country", "string")]
_BOOKING = [("classname", "string"), ("time", "string"), ("day", "id"), ("date", "string"), ("teacher", "id"),
            ("classroom", "id"), ("active", "flag")]
# Body fields of each route and how each is typed: text, an id (integer or digit string), a list of
# texts, or a flag. Passwords are checked at sign-up and never written to a typed table.
ROUTE_FIELDS = {
    PARENT_SIGNUP: _ACCOUNT,
    MANAGER_SIGNUP: _ACCOUNT,
    ADMIN_SIGNUP: _ACCOUNT,
    SUPPORT_STUDENT: _ACCOUNT + [("parentID", "id"), ("className", "string")],
    GENERAL_STUDENT: _ACCOUNT + [("parentID", "id"), ("classroom", "id")],
    TEACHER_SIGNUP: _ACCOUNT + [("subject", "strings")] + [(d, "strings") for d in (
        "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")],
    CLASSROOM: [("classroomName", "string"), ("maxStudents", "id"), ("managerID", "id"), ("classtype", "string"),
                ("parentID", "id")],
    BOOKING_WEEKLY: _BOOKING,
    BOOKING_DATED: _BOOKING,
    BACKFILL: [("classID", "id"), ("classDate", "string"), ("classTime", "string")],
    JOIN: [("sessionID", "id")],
    CANCEL: [("sessionID", "id")],
    TOPUP: [("Parentid", "id"), ("classesAdded", "id")],
}


ROUTE_PARTITION = "route_name"


def snake(name: str) -> str:
    """``parentID`` -> ``parent_id``, ``classesAdded`` -> ``classes_added``."""
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def _typed(v, name: str, kind: str):
    if kind == "string":
        return json_string(v, name)
    if kind == "id":
        return json_id(v, name)
    if kind == "strings":
        return F.when(field_kind(v, name) == "ARRAY", F.try_variant_get(v, f"$.{name}", "array<string>"))
    return json_flag(v, name)


def _all_fields() -> list[tuple[str, str]]:
    """Every (field, kind) named by any route, once, in first-seen order."""
    seen: dict[str, str] = {}
    for fields in ROUTE_FIELDS.values():
        for name, kind in fields:
            seen.setdefault(name, kind)
    return list(seen.items())


def typed_requests(parsed: DataFrame) -> DataFrame:
    """All object-bodied requests with every route's fields typed; a field is null on routes that lack it."""
    v = F.col("v")
    columns = []
    for name, kind in _all_fields():
        routes = [route for route, fields in ROUTE_FIELDS.items() if (name, kind) in fields]
        columns.append(F.when(F.col("route").isin(routes), _typed(v, name, kind)).alias(snake(name)))
    return (parsed.filter(F.col("route").isin(list(ROUTE_FIELDS)) & F.col("is_object"))
            .select("request_id", "actor_id", "requested_at", *columns,
                    F.col("route").alias(ROUTE_PARTITION)))


def route_table(spark, routes_dir: str, route: str) -> DataFrame:
    """The typed table of one route, read from its partition with only the route's own fields."""
    fields = [snake(name) for name, _ in ROUTE_FIELDS[route]]
    table = spark.read.parquet(routes_dir).filter(F.col(ROUTE_PARTITION) == route_folder(route))
    return table.select("request_id", "actor_id", "requested_at", *fields)


def quarantined_bodies(parsed: DataFrame) -> DataFrame:
    """Requests whose body is not a JSON object, with the raw text."""
    return parsed.filter(~F.col("is_object")).select("request_id", "route", "actor_id", "requested_at", "body")


def route_folder(route: str) -> str:
    return route.strip("/").replace("/", "_")


def write_route_tables(raw: DataFrame, routes_dir: str, quarantine_dir: str, batch_id: int | None = None) -> None:
    """Write the typed requests, one partition per route, and the quarantine. ``raw`` has the log's columns.

    All routes are written by one job over one scan: the table carries the
    union of the routes' fields and is partitioned by route, and
    ``route_table`` reads one route's partition with only its fields. With a
    ``batch_id`` each output gets a ``batch=<id>`` sub-folder, overwritten on replay.
    """
    parsed = parsed_requests(raw)
    suffix = [] if batch_id is None else [f"batch={batch_id}"]
    typed = typed_requests(parsed).withColumn(ROUTE_PARTITION, F.regexp_replace(
        F.regexp_replace(F.col(ROUTE_PARTITION), "^/+|/+$", ""), "/", "_"))
    typed.write.mode("overwrite").partitionBy(ROUTE_PARTITION).parquet(os.path.join(routes_dir, *suffix))
    quarantined_bodies(parsed).write.mode("overwrite").parquet(os.path.join(quarantine_dir, *suffix))
