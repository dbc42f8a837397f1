"""A uniformly random order of all rows, dealt into shards, by a two-pass external shuffle.

The first pass scatters rows over buckets that fit a task's memory, by a seeded hash. The second shuffles each
bucket (Fisher-Yates) and writes it. The buckets' order and the order inside them make one random order of all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from classbook.llm.storage import stored

BUCKET_BYTES = 32 << 20
#: Larger inputs get larger buckets, so that the table of bucket sizes stays small enough to broadcast.
MOST_BUCKETS = 1 << 16


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, text: str = "text") -> DataFrame:
    """All rows in a column `record`, with the shard they go to and their slot there.

    Shards hold equal numbers of rows, at most one apart, and slots count from 0 without gaps. Rows are dealt one by
    one, so repeated rows and ids, null texts and columns of any name are kept as they are. No rows give no shards.
    """
    sizes = rows.select((F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    buckets = min(MOST_BUCKETS, total // BUCKET_BYTES + 1)
    scattered = (rows.select(F.struct("*").alias("record")).withColumn("row", F.monotonically_increasing_id())
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(buckets))))

    def shuffle(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("row").to_numpy())
        np.random.default_rng([seed, table.column("bucket")[0].as_py()]).shuffle(order)
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))

    schema = T.StructType([*scattered.schema.fields, T.StructField("place", T.LongType())])
    written = stored(scattered.groupBy("bucket").applyInArrow(shuffle, schema))
    counts = sorted(written.groupBy("bucket").count().collect())
    before, starts = 0, []
    for bucket, count in counts:
        starts.append((bucket, before))
        before += count
    first = rows.sparkSession.createDataFrame(starts, "bucket long, before long")
    place = F.col("before") + F.col("place")
    return written.join(F.broadcast(first), "bucket").select(
        "record", (place % shards).cast("int").alias("shard"), F.floor(place / shards).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder of Parquet files per shard, with the records' own columns and their slot, in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
