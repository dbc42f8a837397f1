"""Joining and cancelling classes from the request log.

A join is admitted from 10 minutes before to 50 minutes after the session's
start, inclusive, comparing the request time truncated to the minute with the
full start timestamp, so a class near midnight works. A session may be joined
after it was cancelled. A repeated join is accepted and keeps the first time;
a repeated cancellation is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classbook.functions.clock import start_timestamp
from classbook.functions.jsonfields import json_id
from classbook.operators.onboarding import first_reason
from classbook.sources import requests as R
from classbook.sources.tables import Tables

EARLY_MINUTES = 10
LATE_MINUTES = 50


def session_requests(api_requests: DataFrame, route: str) -> DataFrame:
    """(request_id, requested_at, user_id, session_id) of distinct requests on a join or cancel route."""
    reqs = R.parsed_requests(api_requests, [route])
    sid = json_id(F.col("v"), "sessionID")
    return reqs.select("request_id", "requested_at", F.col("actor_id").alias("user_id"),
                       F.when(sid > 0, sid).alias("session_id"))


def in_join_window(requested_at: Column, start: Column) -> Column:
    """Whether the request's minute lies from 10 minutes before the start to 50 after it. No time zone takes part."""
    minute = F.substring(requested_at.cast("string"), 1, len("2026-12-14 10:00")).cast("timestamp_ntz")
    return minute.between(F.timestamp_add("MINUTE", F.lit(-EARLY_MINUTES), start),
                          F.timestamp_add("MINUTE", F.lit(LATE_MINUTES), start))


def decide_joins(reqs: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Join requests with their first failing rule: malformed, unknown_session, outside_window, unknown_user."""
    starts = sessions.select("session_id", start_timestamp("class_date", "time_s").alias("start"),
                             F.lit(True).alias("session_ok"))
    known = users.select("user_id", F.lit(True).alias("user_ok"))
    df = reqs.join(starts, "session_id", "left").join(known, "user_id", "left")
    reason = first_reason(
        ("malformed", F.col("session_id").isNull()),
        ("unknown_session", F.col("session_ok").isNull()),
        ("outside_window", ~in_join_window(F.col("requested_at"), F.col("start"))),
        ("unknown_user", F.col("user_ok").isNull()),
    )
    return df.withColumn("reason", reason)


def _over_pair(value: Column, taken: Column) -> Column:
    """The least value over the requests of a session and user that are taken. Each other request is a group of its own."""
    pair = [F.when(taken, F.col("session_id")), F.when(taken, F.col("user_id")), F.when(~taken, F.col("request_id"))]
    return F.when(taken, F.min(value).over(Window.partitionBy(*pair)))


def admit_joins(t: Tables) -> DataFrame:
    """Per join request: admitted or the first failing rule, and the pair's recorded join time."""
    decided = decide_joins(session_requests(t.api_requests, R.JOIN), t.class_sessions, t.users)
    ok = F.col("reason").isNull()
    decided = decided.withColumn("first_request", _over_pair(F.col("requested_at"), ok))
    stored = t.class_joins.groupBy("session_id", "user_id").agg(F.min("joined_at").alias("stored_at"))
    return (decided.join(stored, ["session_id", "user_id"], "left")
            .select("request_id", "session_id", "user_id", ok.alias("accepted"), "reason",
                    F.when(ok, F.coalesce("stored_at", "first_request")).alias("joined_at")))


def join_rows(t: Tables, pairs: DataFrame) -> DataFrame:
    """class_joins rows of admitted (session_id, user_id, joined_at), with the session's details and the user's role."""
    sessions = t.class_sessions.select("session_id", "slot_id", "class_date", "time_s", "classroom_id")
    return (pairs.join(sessions, "session_id").join(t.users.select("user_id", "role"), "user_id")
            .select("session_id", "user_id", "slot_id", "class_date", "time_s", "classroom_id",
                    F.lit(None).cast("int").alias("score"), "role", "joined_at"))


def new_join_rows(t: Tables, decisions: DataFrame) -> DataFrame:
    """class_joins rows to append: one per admitted (session, user) pair not yet stored."""
    pairs = (decisions.filter("accepted").groupBy("session_id", "user_id")
             .agg(F.min("joined_at").alias("joined_at"))
             .join(t.class_joins.select("session_id", "user_id"), ["session_id", "user_id"], "left_anti"))
    return join_rows(t, pairs)


def check_cancellations(reqs: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Cancel requests with their first failing rule: malformed, unknown_session, unknown_user."""
    known_sessions = sessions.select("session_id", F.lit(True).alias("session_ok"))
    known = users.select("user_id", F.lit(True).alias("user_ok"))
    df = reqs.join(known_sessions, "session_id", "left").join(known, "user_id", "left")
    return df.withColumn("reason", first_reason(("malformed", F.col("session_id").isNull()),
                                                ("unknown_session", F.col("session_ok").isNull()),
                                                ("unknown_user", F.col("user_ok").isNull())))


def decide_cancellations(reqs: DataFrame, sessions: DataFrame, users: DataFrame, stored: DataFrame) -> DataFrame:
    """Cancel requests in request order: the rules of ``check_cancellations``, then repeat."""
    already = stored.select("session_id", "user_id").distinct().withColumn("stored", F.lit(True))
    df = check_cancellations(reqs, sessions, users)
    df = df.withColumn("first_request", _over_pair(F.col("request_id"), F.col("reason").isNull()))
    repeat = F.col("stored") | (F.col("request_id") != F.col("first_request"))
    return (df.join(already, ["session_id", "user_id"], "left")
            .withColumn("reason", F.coalesce(F.col("reason"), F.when(repeat, F.lit("repeat")))))


def cancellation_rows(t: Tables, reqs: DataFrame) -> DataFrame:
    """cancellations rows of accepted requests, stamped with the request time; ``request_id`` tells which came first."""
    sessions = t.class_sessions.select("session_id", "slot_id", "class_date", "time_s")
    return reqs.join(sessions, "session_id").select("session_id", "user_id", "slot_id", "class_date", "time_s",
                                                    F.col("requested_at").alias("cancelled_at"), "request_id")


def cancel_sessions(t: Tables) -> DataFrame:
    """Per cancel request: recorded, or refused with the first failing rule (a repeat is refused)."""
    decided = decide_cancellations(session_requests(t.api_requests, R.CANCEL), t.class_sessions, t.users,
                                 t.cancellations)
    return decided.select("request_id", "session_id", "user_id", F.col("reason").isNull().alias("accepted"),
                         "reason")


def new_cancellation_rows(t: Tables) -> DataFrame:
    """cancellations rows to append for the accepted requests, stamped with the request time."""
    decided = decide_cancellations(session_requests(t.api_requests, R.CANCEL), t.class_sessions, t.users,
                                 t.cancellations)
    return cancellation_rows(t, decided.filter(F.col("reason").isNull()))
