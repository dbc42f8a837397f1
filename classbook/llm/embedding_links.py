"""Near-duplicate vectors: hashing by random hyperplanes, exact cosines inside buckets, connected components.

Each table cuts the space by a few random hyperplanes through the origin; a vector's bucket is the side it lies on of
each. The number of planes follows the number of vectors, and the number of tables follows from the planes and the
recall asked for at the threshold. Equal vectors are one node. A bucket that exceeds a block's size is split into
blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from classbook.llm.components import connected_components
from classbook.llm.storage import stored

COSINE = 0.93
#: Chance that a pair right at the threshold shares a bucket in some table; closer pairs have a higher one.
RECALL = 0.995
BUCKET, BLOCK = 64, 1024


def _plan_tables(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Planes a table, and tables."""
    planes = max(1, math.ceil(math.log2(max(2, vectors / BUCKET))))
    same = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same))) if same < 1 else 1


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _linked_pairs(vectors: np.ndarray, codes: np.ndarray, table: int, blocks: np.ndarray, cosine: float):
    """Linked rows of one bucket or pair of blocks, and which of the links no earlier table has found."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    across = blocks.min() != blocks.max()
    for start in range(0, len(unit), 256):
        close = unit[start:start + 256] @ unit.T >= cosine
        close[np.arange(len(close)), np.arange(start, start + len(close))] = False
        if across:
            close &= blocks[start:start + 256, None] != blocks
        a, b = np.nonzero(close)
        a += start
        yield a, b, ~(codes[a, :table] == codes[b, :table]).any(axis=1)


def link_vectors(rows: DataFrame, cosine: float = COSINE, recall: float = RECALL, seed: int = 0) -> DataFrame:
    """One row per vector: how many others it is linked with, the smallest vec_id that links lead to, and whether it stays.

    rows needs vec_id, embedding and label. Vectors with equal labels link when their cosine reaches the threshold.
    A vector that is null or zero, holds a null or non-finite component, or has no label or id links with nothing.
    Repeated rows are vectors of their own and link with each other.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(vector, lambda x: x != 0))
    keyed = rows.select("vec_id", "label", vector.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable")).withColumns({
        "k1": F.xxhash64("label", "embedding"), "k2": F.xxhash64("embedding", "label")})
    nodes = stored(keyed.where("usable").groupBy("k1", "k2").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()))
    most = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, tables = _plan_tables(most, cosine, recall)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            widths = np.diff(column.offsets.to_numpy())
            codes = np.zeros((batch.num_rows, tables), np.int64)
            for width in np.unique(widths).tolist():
                chosen = np.flatnonzero(widths == width)
                normals = np.random.default_rng([seed, width]).standard_normal((width, tables * planes))
                sides = (_matrix(column.take(pa.array(chosen))) @ normals > 0).reshape(len(chosen), tables, planes)
                codes[chosen] = sides @ (1 << np.arange(planes)) + (width << planes)
            yield batch.append_column("codes", pa.array(codes.tolist(), pa.list_(pa.int64())))

    coded = stored(nodes.select("node", "label", "copies", "embedding").mapInArrow(
        encode, "node long, label " + rows.schema["label"].dataType.simpleString() + ", copies long, embedding array<double>, codes array<long>"))
    entries = coded.select("node", "label", F.posexplode("codes").alias("table", "code"))
    sizes = entries.groupBy("label", "table", "code").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    spread = coded.select("*", F.posexplode("codes").alias("table", "code")).join(sizes, ["label", "table", "code"]).withColumn("blocks", blocks)
    spread = spread.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # Each block meets every block of its bucket once, itself included.
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(group: pa.Table) -> pa.Table:
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        codes, table = _matrix(group.column("codes")).astype(np.int64), group.column("table")[0].as_py()
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        found = list(_linked_pairs(_matrix(group.column("embedding")), codes, table, group.column("block").to_numpy(), cosine))
        for a, b, new in found:
            links += np.bincount(a[new], copies[b[new]], len(node)).astype(np.int64)
        while True:
            before = root.copy()
            for a, b, _ in found:
                np.minimum.at(root, a, root[b])
            root = root[root]
            if (root == before).all():
                break
        return pa.table({"node": node, "links": links, "root": node[root]})

    compared = stored(spread.select("node", "copies", "embedding", "codes", "label", "table", "code", "low", "high", "block")
                      .groupBy("label", "table", "code", "low", "high").applyInArrow(compare, "node long, links long, root long")
                      .where("links > 0 or node <> root"))
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (nodes.select("node", "k1", "k2", "copies", "least").join(roots, "node", "left")
             .join(compared.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").withColumn("root", F.coalesce("root", "node")))
    component = found.join(found.groupBy("root").agg(F.min("least").alias("component_id")), "root").select(
        "k1", "k2", F.lit(True).alias("usable"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return keyed.select("vec_id", "k1", "k2", "usable").join(component, ["k1", "k2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
