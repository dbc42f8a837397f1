"""Running ranks per key that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of an order-value range inside one key. A hot key is split into
# ranges of this many consecutive order values, each ranked in its own task.
RANGE_WIDTH = 1 << 16


def split_rank(df: DataFrame, keys: list[str], order: str | list[str], out_col: str = "rank",
               width: int = RANGE_WIDTH) -> DataFrame:
    """``row_number()`` over ``partitionBy(keys).orderBy(order)``, computed in ranges.

    The first order column must be an integer; the order columns together must
    be unique within a key. Rows are ranked inside (key, range) groups, where a
    range is ``width`` consecutive values of the first order column, and each
    group's rank is offset by the row counts of the key's earlier ranges. The
    count table has one row per occupied range, so the only key-wide window
    runs over counts, not rows.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    ranged = df.withColumn("_range", F.floor(F.col(order_cols[0]) / F.lit(width)))
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_cols)))
    counts = (ranged.groupBy(*keys, "_range").count()
              .withColumn("_offset", F.coalesce(F.sum("count").over(
                  Window.partitionBy(*keys).orderBy("_range")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("count"))
    # The count table is small next to the rows; adaptive execution broadcasts it once its measured size
    # is under the broadcast threshold, and shuffles it otherwise.
    joined = local.join(counts, [*keys, "_range"])
    return (joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_offset"))
