"""Families of similar texts among candidates that share a key.

Comparing all pairs of a key's texts would cost their number squared. So they are first compared with one of them, the
most typical; what is found to be one family needs no more comparison inside. What is then left apart can still be
close to that text without being similar to each other: copies with many changes. Those are compared with the rest of
their surroundings in blocks, each block a group of its own, which give the links and not the pairs. So are texts in
different surroundings that share a frequent key, such as a common passage. Only those that share rare keys are paired
one by one, if they share as many as similar texts must; there are at most so many pairs for each text and key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from classbook.llm.components import connected_components
from classbook.llm.storage import stored
from classbook.llm.text import chunks

#: Groups are compared with another of their members as long as this share of the comparisons links two families.
STILL_LINKING = 0.1
#: Texts that share a key are paired one by one up to this number, and compared in blocks beyond it.
MOST_PAIRED = 16
#: Texts in a block, and their bytes.
BLOCK_TEXTS, BLOCK_BYTES = 512, 8 << 20

#: For each row with text_a and text_b: whether they are similar, and whether they are at least close.
Similar = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
#: Takes the texts of a block; the result tells which of the given ones are similar to one of them.
Block = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows (key, node, size) whose key more than one node has, and how many rows have it (uses)."""
    group = Window.partitionBy("key")
    return stored(keys.withColumns({"low": F.min("node").over(group), "high": F.max("node").over(group),
                                     "uses": F.count("*").over(group)})
                  .where("low < high").select("key", "node", "size", "uses"))


def texts_of(members: DataFrame, texts: DataFrame) -> DataFrame:
    """One text (node, text) for each node that occurs among the members."""
    wanted = members.select("node").distinct()
    return stored(texts.join(wanted, "node", "left_semi").dropDuplicates(["node"]))


def _compare(pairs: DataFrame, texts: DataFrame, similar: Similar) -> DataFrame:
    """The pairs (a, b) with columns that tell whether their texts are similar, and whether they are close."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_b"):
            linked, close = similar(batch)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(close, pa.bool_())],
                                             names=["a", "b", "linked", "close"])

    return stored(pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                  .mapInArrow(judge, "a long, b long, linked boolean, close boolean"))


def _surroundings(members: DataFrame, tested: DataFrame) -> DataFrame:
    """(node, around): the most typical text that each node was found close to, itself included."""
    typical = members.select("node", "typical").distinct()
    close = tested.where("close").select(F.col("a").alias("node"), F.col("b").alias("around"))
    both = close.unionAll(close.select("around", "node"))
    rated = both.join(typical.withColumnRenamed("node", "around"), "around").select("node", F.struct("typical", "around").alias("best"))
    own = typical.select("node", F.struct("typical", F.col("node").alias("around")).alias("best"))
    return rated.unionAll(own).groupBy("node").agg(F.max("best").alias("best")).select("node", F.col("best.around").alias("around"))


def _links_in_blocks(nodes: DataFrame, texts: DataFrame, block: Block) -> DataFrame:
    """Links (a, b) that join different families of the same surroundings. nodes: (node, root, around, known).

    Texts with the same `known` have been compared before. The texts of large surroundings are dealt to parts, and each
    two parts meet in a group. Within one, a link joins two families at once, so there are fewer links than texts.
    """
    def link(table: pa.Table) -> pa.Table:
        root, node, part, known = (table.column(name).to_numpy().copy() for name in ("root", "node", "part", "known"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        similar_to, links = block(table.column("text").combine_chunks()), []
        for i in np.flatnonzero(part == low).tolist():
            others = np.flatnonzero((part == high) & (root != root[i]) & (known != known[i]))
            if low == high:
                others = others[others > i]
            for j in (others[similar_to(i, others)] if len(others) else others).tolist():
                if root[j] != root[i]:
                    links.append((node[i], node[j]))
                    root[root == root[j]] = root[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sized = nodes.join(texts.select("node", F.octet_length("text").alias("bytes")), "node")
    groups = (sized.groupBy("around").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("texts"), F.sum("bytes").alias("bytes"))
              .where("low < high").select("around", F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).alias("parts")))
    dealt = nodes.join(groups, "around").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = met.select("around", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "root", "known")
    # Few texts can take long to compare, so their groups are dealt to all tasks.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(met.join(texts, "node").repartition(tasks, "around", "low", "high").groupBy("around", "low", "high").applyInArrow(link, "a long, b long"))


def find_families(members: DataFrame, texts: DataFrame, similar: Similar, block: Block, sizes_fit: Callable[[Column, Column], Column],
                  least_shared: Callable[[Column], Column] = lambda larger: F.lit(1)) -> DataFrame:
    """(node, root) for every node that is similar to another, root being the smallest node of its family.

    members comes from shared_keys: similar nodes share at least one key. similar judges a batch with text_a and
    text_b, and block does the same within a block; sizes_fit says which sizes of a smaller and a larger text allow
    similarity at all, and least_shared how many keys similar texts have in common, given the larger size.
    """
    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]
    fit = sizes_fit(F.least("size", "other_size"), F.greatest("size", "other_size"))
    # A family's most typical text shares the most keys with the others, and is compared with them first.
    typical = members.groupBy("node").agg(F.sum("uses").alias("typical"))
    members = stored(members.drop("uses").join(typical, "node"))
    tested, roots, turn, share = None, None, 0, 1.0
    group = Window.partitionBy("key")
    while share >= STILL_LINKING:
        known = _with_roots(members, roots)
        order = F.xxhash64("node", F.lit(turn)) if turn else F.col("typical")
        head = F.max(F.struct(order, "node", "root", "size")).over(group)
        pairs = known.withColumn("head", head).select("node", "size", "root", F.col("head.node").alias("other"),
                                                      F.col("head.size").alias("other_size"), F.col("head.root").alias("other_root"))
        pairs = pairs.where("root <> other_root").where(fit).select(*pair).distinct()
        found = _compare(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), texts, similar)
        tested = found if tested is None else tested.unionAll(found)
        roots = _joined(roots, found.where("linked"))
        share, turn = found.agg(F.avg(F.col("linked").cast("int"))).first()[0] or 0, turn + 1

    around = stored(_surroundings(members, tested))
    roots = _joined(roots, _links_in_blocks(_with_roots(around, roots).withColumn("known", F.col("node")), texts, block))
    left = _left_apart(members, roots, around)
    frequent = left.where(F.col("texts") > MOST_PAIRED).select("node", "root", F.col("key").alias("around"), F.col("around").alias("known"))
    roots = _joined(roots, _links_in_blocks(frequent, texts, block))
    known = left.where(F.col("texts") <= MOST_PAIRED)
    others = known.select("key", *(F.col(name).alias(new) for name, new in (("node", "other"), ("size", "other_size"), ("root", "other_root"), ("around", "other_around"))))
    pairs = known.join(others, "key").where("node < other and root <> other_root and around <> other_around").where(fit)
    pairs = (pairs.groupBy(*pair).agg(F.count("*").alias("shared"), F.max(F.greatest("size", "other_size")).alias("larger"))
             .where(F.col("shared") >= least_shared(F.col("larger"))).select("a", "b"))
    return _joined(roots, _compare(pairs.join(tested, ["a", "b"], "left_anti"), texts, similar).where("linked"))


def _left_apart(members: DataFrame, roots: DataFrame, around: DataFrame) -> DataFrame:
    """(key, node, size, root, around, texts) for keys whose texts are of several families and surroundings."""
    group = Window.partitionBy("key")
    bounds = {f"{end}_{name}": of(name).over(group) for name in ("root", "around") for end, of in (("low", F.min), ("high", F.max))}
    known = (_with_roots(members, roots).join(around, "node").withColumns(bounds).where("low_root < high_root and low_around < high_around")
             .select("key", "node", "size", "root", "around").distinct())
    return stored(known.withColumn("texts", F.count("*").over(group)))


def _with_roots(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return rows.withColumn("root", F.col("node"))
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _joined(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """The families after more links. Earlier links are known by their families, so only new ones are followed."""
    links = links.select("a", "b")
    if roots is None:
        return connected_components(links)
    return roots if links.isEmpty() else connected_components(links.unionAll(roots.select("node", "root")))
