"""Shared pieces of the streaming jobs: sources, the per-batch output log, and running to completion.

Every streaming job here writes with ``foreachBatch`` into a log folder with
one sub-folder per micro-batch (``batch=<id>``). A batch's output is computed
only from the stored tables and from batches with a lower id, and is written
with overwrite, so when Spark replays a batch after a failure (the checkpoint
records offsets, not our output) the replay rewrites exactly the same rows.
Restarts therefore neither lose nor repeat records.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from classbook.session import is_folder
from classbook.sources.tables import SCHEMAS

BATCH_COL = "batch"


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table in arrival order: a folder ``<name>.parquet/`` or a single file of that name."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = os.path.join(base, f"{name}.parquet")
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def tick_source(spark: SparkSession, ticks_per_batch: int) -> DataFrame:
    """Numbered ticks (``value``), so many per micro-batch, the first batch at once.

    They depend on the batch number and not on the wall clock, so a replay yields the same ticks. How often a batch
    runs is up to the query's trigger.
    """
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", ticks_per_batch)
            .option("startTimestamp", 0).option("advanceMillisPerBatch", 1000).load())


def calendar_ticks(spark: SparkSession, start: dt.date, every_minutes: int = 10, days_per_batch: int = 1) -> DataFrame:
    """The ticks of past or coming days: tick ``n`` is ``start + n * every_minutes``, one or more days per micro-batch."""
    ticks = tick_source(spark, 24 * 60 // every_minutes * days_per_batch)
    origin = F.lit(start).cast("timestamp_ntz")
    return ticks.select(F.timestamp_add("MINUTE", F.col("value") * every_minutes, origin).alias("tick_at"))


def log_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])


def init_log(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the log folder with an empty marker batch (-1) so it can be read before the first batch lands."""
    marker = os.path.join(path, f"{BATCH_COL}=-1")
    empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    empty.write.mode("overwrite").parquet(marker)


def read_log(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All logged rows, or those of batches with an id below ``before``."""
    df = spark.read.schema(log_schema(schema)).parquet(path)
    if before is not None:
        df = df.filter(F.col(BATCH_COL) < before)
    return df.filter(F.col(BATCH_COL) >= 0).drop(BATCH_COL)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything the source has now, then stop (a scheduled catch-up run)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_until(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
              done: Callable[[], bool], poll_seconds: float = 0.2) -> StreamingQuery:
    """Run an unbounded stream until ``done()`` holds, then stop it; the checkpoint allows a later restart."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(processingTime="0 seconds").start())
    while not done():
        if query.exception() is not None:
            raise query.exception()
        time.sleep(poll_seconds)
    query.stop()
    return query
