"""Continuous parsing of the request log.

Each micro-batch is parsed exactly like the batch parser (one record per
request id, object check, key count), minus request ids already emitted by an
earlier batch, and also written as typed per-route tables plus a quarantine of
bodies that are not JSON objects.

The records are stored by range of request ids. A repeated request has the id of the first one, so a batch looks for
repeats only in the ranges of its own ids, however long the history is.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classbook.session import is_folder
from classbook.sources.requests import RECORD_SCHEMA, request_records, write_route_tables
from classbook.streaming.common import BATCH_COL, run_available, table_stream

ID_RANGE = "id_range"
IDS_PER_RANGE = 1 << 20
STORED_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField(BATCH_COL, T.LongType()), T.StructField(ID_RANGE, T.LongType())])


def _id_range() -> Column:
    return F.floor(F.col("request_id") / IDS_PER_RANGE)


def stored_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all batches with their batch and id range; none before the first batch."""
    if not is_folder(spark, path):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def earlier_records(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The records of earlier batches that a request of this batch could repeat."""
    # Requests arrive about in the order of their ids, so a batch has few ranges.
    ranges = [r[0] for r in batch.select(_id_range()).distinct().collect()]
    return stored_records(spark, path).filter((F.col(BATCH_COL) < batch_id) & F.col(ID_RANGE).isin(ranges))


def ingest_requests(spark: SparkSession, tables_dir: str, out_dir: str, max_files_per_trigger: int | None = None
                    ) -> None:
    """Run the ingest stream over the request log until it has consumed the files present now."""
    records_path = os.path.join(out_dir, "records")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = earlier_records(spark, records_path, batch, batch_id).select("request_id")
        fresh = batch.join(seen, "request_id", "left_anti")
        (request_records(fresh).withColumn(ID_RANGE, _id_range()).write.mode("overwrite").partitionBy(ID_RANGE)
         .parquet(os.path.join(records_path, f"{BATCH_COL}={batch_id}")))
        write_route_tables(fresh, os.path.join(out_dir, "routes"), os.path.join(out_dir, "quarantine"),
                           batch_id=batch_id)

    stream = table_stream(spark, tables_dir, "api_requests", max_files_per_trigger)
    run_available(stream, handle, os.path.join(out_dir, "_checkpoint"))


def ingested_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every request record emitted so far."""
    return stored_records(spark, os.path.join(out_dir, "records")).select(*RECORD_SCHEMA.fieldNames())
