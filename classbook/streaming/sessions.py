"""The ten-minute session job as a stream of ticks.

Each tick runs the daily rule for its date with the tables as they are at that moment, so a slot booked during the day
gets its session at the next tick. New sessions are added to ``class_sessions`` (see ``classbook.sources.additions``),
which holds one session per room, date and time however often ticks repeat.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classbook.operators.timetable import new_sessions
from classbook.sources.additions import add_rows, added_rows, with_additions
from classbook.sources.tables import load_tables
from classbook.streaming.common import calendar_ticks, run_until, tick_source

SESSION_COLUMNS = ["slot_id", "class_date", "classroom_id", "teacher_id", "parent_id", "time_s", "session_id"]


def add_due_sessions(spark: SparkSession, tables_dir: str, added_dir: str, from_date: dt.date, to_date: dt.date) -> None:
    """Add the sessions that the dates still lack."""
    t = load_tables(spark, tables_dir)
    add_rows(t, added_dir, "class_sessions", new_sessions(with_additions(t, added_dir), from_date, to_date))


def start_session_job(spark: SparkSession, tables_dir: str, added_dir: str, checkpoint: str, every: str = "10 minutes",
                      today: Callable[[], dt.date] = lambda: dt.datetime.now(dt.timezone.utc).date()) -> StreamingQuery:
    """Keep today's sessions current: a run at once and then one every ten minutes, until the query is stopped.

    After an outage that spans midnight, the missed dates are for ``catch_up_sessions``.
    """
    def handle(_: DataFrame, __: int) -> None:
        day = today()
        add_due_sessions(spark, tables_dir, added_dir, day, day)

    return (tick_source(spark, 1).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


def keep_sessions_current(spark: SparkSession, tables_dir: str, out_dir: str, from_date: dt.date, to_date: dt.date,
                          stop_after: dt.date | None = None) -> None:
    """Replay the ticks of ``from_date``..``to_date`` (one day per micro-batch) and stop.

    ``stop_after`` stops earlier, after the batch of that date; running again
    with the same ``out_dir`` resumes from the checkpoint.
    """
    last = stop_after or to_date
    seen: list[dt.date] = []

    def handle(ticks: DataFrame, _: int) -> None:
        first, final = ticks.agg(F.min(F.to_date("tick_at")), F.max(F.to_date("tick_at"))).first()
        if first <= to_date:
            add_due_sessions(spark, tables_dir, out_dir, first, min(final, to_date))
        seen.append(final)

    run_until(calendar_ticks(spark, from_date), handle, os.path.join(out_dir, "_checkpoint"),
              done=lambda: any(day >= last for day in seen))


def created_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return added_rows(spark, out_dir, "class_sessions").select(*SESSION_COLUMNS)
