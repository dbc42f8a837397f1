"""Rows added to the dated fact tables, as new files beside the tables instead of a rewritten table.

Jobs that run many times a day (the session job, join admission, cancellations) add few rows to tables that hold years
of history. They write only those rows, into one folder per class date of an additions folder; ``with_additions``
shows them as part of the tables. A job that runs again adds nothing: a row is written only if the table
has no row with its key yet, and only the dates of the new rows are read to find out.

Requests can arrive out of order. When a later batch holds an earlier one for a key that was added before, its row is
written too, and readers take the earliest. Rows of the table itself are never replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classbook.session import checkpoint_dir, is_folder
from classbook.sources.tables import SCHEMAS, Tables, table_path

DATE = "class_date"


@dataclass(frozen=True)
class Growth:
    """How a table grows: the columns that identify a row, and the column whose lowest value wins."""

    key: tuple[str, ...]
    earliest: str


GROWTH = {
    "class_sessions": Growth(("classroom_id", DATE, "time_s"), "slot_id"),
    "class_joins": Growth(("session_id", "user_id", DATE), "joined_at"),
    "cancellations": Growth(("session_id", "user_id", DATE), "request_id"),
}


def _files(spark: SparkSession, added_dir: str, name: str) -> DataFrame | None:
    """Every row ever added, replaced ones included; None before the first."""
    path = table_path(added_dir, name)
    if not is_folder(spark, path):
        return None
    schema = SCHEMAS[name]
    if GROWTH[name].earliest not in schema.fieldNames():
        schema = T.StructType([*schema.fields, T.StructField(GROWTH[name].earliest, T.LongType())])
    return spark.read.schema(schema).parquet(path)


def added_rows(spark: SparkSession, added_dir: str, name: str) -> DataFrame:
    """The rows added to a table, one per key."""
    files = _files(spark, added_dir, name)
    columns = SCHEMAS[name].fieldNames()
    if files is None:
        return spark.createDataFrame([], SCHEMAS[name])
    growth = GROWTH[name]
    rest = [c for c in columns if c not in growth.key]
    return (files.groupBy(*growth.key).agg(F.min_by(F.struct(*rest), growth.earliest).alias("row"))
            .select(*[F.col(c if c in growth.key else f"row.{c}").alias(c) for c in columns]))


def with_additions(t: Tables, added_dir: str) -> Tables:
    """The tables together with the rows added to them."""
    return t.with_frames(**{name: t[name].unionByName(added_rows(t.spark, added_dir, name)) for name in GROWTH
                            if is_folder(t.spark, table_path(added_dir, name))})


def add_rows(t: Tables, added_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Adds the rows whose key the table lacks, and returns them. ``t`` holds the table without its additions.

    The rows are fixed in the checkpoint folder first: what is written can't depend on what this call writes.
    """
    growth = GROWTH[name]
    fields = {f.name: f.dataType for f in SCHEMAS[name].fields} | {growth.earliest: rows.schema[growth.earliest].dataType}
    checkpoint_dir(t.spark)
    rows = rows.select(*[F.col(c).cast(kind).alias(c) for c, kind in fields.items()]).checkpoint()
    # At most as many values as there are days in the calendar.
    days = [r[0] for r in rows.select(DATE).distinct().collect()]
    if not days:
        return rows.select(*SCHEMAS[name].fieldNames())
    key = list(growth.key)
    fresh = rows.join(t[name].filter(F.col(DATE).isin(days)).select(key), key, "left_anti")
    files = _files(t.spark, added_dir, name)
    if files is not None:
        known = files.filter(F.col(DATE).isin(days)).groupBy(*key).agg(F.min(growth.earliest).alias("known"))
        fresh = fresh.join(known, key, "left").filter(F.col("known").isNull() | (F.col(growth.earliest) < F.col("known"))).drop("known")
    fresh = fresh.checkpoint()
    # One date can hold most of the rows; a rebalanced one is written by several tasks.
    fresh.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(table_path(added_dir, name))
    return fresh.select(*SCHEMAS[name].fieldNames())
