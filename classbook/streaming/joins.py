"""Continuous join admission and cancellation recording from the request stream.

Each micro-batch applies the batch rules to its requests and adds the new rows to ``class_joins`` or ``cancellations``
(see ``classbook.sources.additions``). No watermark is used: a request is never dropped for arriving late.

A request can also arrive before its session or its user does. Such a request isn't refused but waits, in a log that
survives restarts, and every run ends by deciding the waiting requests again with the tables as they are then.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classbook.operators.joins import cancellation_rows, check_cancellations, decide_joins, join_rows, session_requests
from classbook.session import checkpoint_dir, is_folder
from classbook.sources import requests as R
from classbook.sources.additions import add_rows, added_rows, with_additions
from classbook.sources.tables import Tables, load_tables
from classbook.streaming.common import init_log, read_log, run_available, table_stream, write_batch

LOG_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("session_id", T.LongType()),
                           T.StructField("user_id", T.LongType()),
                           T.StructField("requested_at", T.TimestampNTZType())])
COLUMNS = LOG_SCHEMA.fieldNames()
# Reasons that a later session or user can remove.
MAY_CHANGE = ("unknown_session", "unknown_user")


@dataclass(frozen=True)
class Route:
    """A stream of requests about sessions: which ones, how they are decided, and the rows that accepted ones add."""

    path: str
    table: str
    decide: Callable[[Tables, DataFrame], DataFrame]
    rows: Callable[[Tables, DataFrame], DataFrame]


def sessions_near(sessions: DataFrame, reqs: DataFrame) -> DataFrame:
    """Sessions that any of the requests could be inside the join window of.

    A request at time r can only join a session starting between r - 50 min
    and r + 10 min, so its date lies within a day of r's date. Filtering on
    that date span lets a date-partitioned session table be read in part;
    only the two boundary dates reach the driver.
    """
    span = reqs.agg(F.min("requested_at").alias("lo"), F.max("requested_at").alias("hi")).first()
    if span["lo"] is None:
        return sessions.limit(0)
    return sessions.filter(F.col("class_date").between(F.date_sub(F.lit(span["lo"].date()), 1),
                                                       F.date_add(F.lit(span["hi"].date()), 1)))


def _decide_joins(t: Tables, reqs: DataFrame) -> DataFrame:
    return decide_joins(reqs, sessions_near(t.class_sessions, reqs), t.users)


def _join_rows(t: Tables, accepted: DataFrame) -> DataFrame:
    return join_rows(t, accepted.groupBy("session_id", "user_id").agg(F.min("requested_at").alias("joined_at")))


def _decide_cancellations(t: Tables, reqs: DataFrame) -> DataFrame:
    return check_cancellations(reqs, t.class_sessions, t.users)


JOINS = Route(R.JOIN, "class_joins", _decide_joins, _join_rows)
CANCELLATIONS = Route(R.CANCEL, "cancellations", _decide_cancellations, cancellation_rows)


def _log(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def _decide(spark: SparkSession, tables_dir: str, added_dir: str, route: Route, reqs: DataFrame) -> DataFrame:
    """Decides requests against the tables as they are now, and adds the accepted ones' rows."""
    t = load_tables(spark, tables_dir)
    now = with_additions(t, added_dir)
    checkpoint_dir(spark)
    decided = route.decide(now, reqs).select(*COLUMNS, "reason").checkpoint()
    add_rows(t, added_dir, route.table, route.rows(now, decided.filter(F.col("reason").isNull())))
    return decided


def waiting_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests whose session or user is still unknown."""
    waiting = read_log(spark, _log(out_dir, "waiting"), LOG_SCHEMA)
    if is_folder(spark, _log(out_dir, "settled")):
        waiting = waiting.join(spark.read.parquet(_log(out_dir, "settled")), "request_id", "left_anti")
    return waiting.dropDuplicates(["request_id"])


def follow_requests(spark: SparkSession, tables_dir: str, out_dir: str, route: Route, added_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    """Decide the requests present in the log now; rerunning continues where the checkpoint left off.

    The new table rows go to ``added_dir``, which streams can share (default: ``tables`` in ``out_dir``).
    """
    added_dir = added_dir or default_additions(out_dir)
    for name in ("accepted", "waiting"):
        init_log(spark, _log(out_dir, name), LOG_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decided = _decide(spark, tables_dir, added_dir, route, session_requests(batch, route.path))
        write_batch(decided.filter(F.col("reason").isNull()).select(*COLUMNS), _log(out_dir, "accepted"), batch_id)
        write_batch(decided.filter(F.col("reason").isin(*MAY_CHANGE)).select(*COLUMNS), _log(out_dir, "waiting"), batch_id)

    requests = table_stream(spark, tables_dir, "api_requests", max_files_per_trigger).filter(F.col("route") == route.path)
    run_available(requests, handle, os.path.join(out_dir, "_checkpoint"))

    decided = _decide(spark, tables_dir, added_dir, route, waiting_requests(spark, out_dir))
    settled = decided.filter(~F.coalesce(F.col("reason").isin(*MAY_CHANGE), F.lit(False)))
    # Should this step break off and run again, it repeats log rows, which readers merge.
    settled.filter(F.col("reason").isNull()).select(*COLUMNS).write.mode("append").parquet(_log(out_dir, "accepted_later"))
    settled.select("request_id").write.mode("append").parquet(_log(out_dir, "settled"))


def default_additions(out_dir: str) -> str:
    return os.path.join(out_dir, "tables")


def admit_join_stream(spark: SparkSession, tables_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                      added_dir: str | None = None) -> None:
    """Admit the join requests present now and add one ``class_joins`` row per new (session, user)."""
    follow_requests(spark, tables_dir, out_dir, JOINS, added_dir, max_files_per_trigger)


def current_joins(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """(session_id, user_id, joined_at) per admitted pair: the stored join time, else the earliest admitted request."""
    accepted = read_log(spark, _log(out_dir, "accepted"), LOG_SCHEMA)
    later = spark.read.schema(LOG_SCHEMA).parquet(_log(out_dir, "accepted_later"))
    admitted = accepted.unionByName(later).groupBy("session_id", "user_id").agg(F.min("requested_at").alias("first_request"))
    stored = load_tables(spark, tables_dir).class_joins.groupBy("session_id", "user_id").agg(F.min("joined_at").alias("stored_at"))
    return (admitted.join(stored, ["session_id", "user_id"], "left")
            .select("session_id", "user_id", F.coalesce("stored_at", "first_request").alias("joined_at")))


def record_cancellation_stream(spark: SparkSession, tables_dir: str, out_dir: str,
                               max_files_per_trigger: int | None = None, added_dir: str | None = None) -> None:
    """Record the cancel requests present now: one ``cancellations`` row per new pair of valid session and user."""
    follow_requests(spark, tables_dir, out_dir, CANCELLATIONS, added_dir, max_files_per_trigger)


def current_cancellations(spark: SparkSession, out_dir: str, added_dir: str | None = None) -> DataFrame:
    """(session_id, user_id, cancelled_at): each new pair stamped with its lowest request id's time."""
    return added_rows(spark, added_dir or default_additions(out_dir), "cancellations").select("session_id", "user_id", "cancelled_at")
