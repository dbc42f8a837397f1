"""The trie of conversation openings: what a cache of shared prefixes would hold, and what it would save.

Sequences are cut at half their depth, again and again. The upper halves form a trie and the lower halves a forest,
and both are built side by side: first every turn is a trie of its own, then neighbours are joined, doubling the depth.
To join two halves, the name of the whole upper one (the cut prefix) is put before each name in the lower one. So the
name of a prefix stands for all its turns, and equal names mean equal prefixes. Totals go the other way: the total of
a lower half is grafted onto every node above it.

A conversation's turns are kept in runs of RUN, each in one row. Halves within a run meet in the row; longer ones meet
in joins. No task holds a whole conversation, nor all conversations of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from classbook.functions.ranking import split_rank
from classbook.llm.storage import stored

#: Turns in a row, a power of two.
RUN = 64
#: Ids in a row while a node's ids are joined to one text.
IDS = 4096
NODE = ["depth", "name"]


def rank_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place): the place of each turn in its conversation, from 1.

    Null turns come first, and ties go by role and text. Null roles and texts are empty. Rows without conv_id belong to
    no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return split_rank(rows, ["conv_id"], ["turn", "role", "text"], "place")


def _name(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _runs(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and RUN depths: the name and size of each turn. The root is everyone's turn at depth 0."""
    ranked = rank_turns(turns)
    mark = _name(F.encode(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), "UTF-8"))
    marked = ranked.select("conv_id", F.col("place").alias("depth"), mark.alias("name"), F.length("text").cast("long").alias("size"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    roots = ids.where("conv_id is not null").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.unhex(F.lit("")).alias("name"), F.lit(0).cast("long").alias("size"))
    run = F.floor(F.col("depth") / RUN).alias("run")
    listed = marked.unionAll(roots).groupBy("conv_id", run).agg(F.sort_array(F.collect_list(F.struct("depth", "name", "size"))).alias("turns"))
    return listed.select("conv_id", "run", F.col("turns.name").alias("names"), F.col("turns.size").alias("sizes"))


def _halves(most: int) -> Iterator[int]:
    half = 1
    while half <= most:
        yield half
        half *= 2


def _within(rows: DataFrame, column: str, other: Callable[[Column, int], Column], merged: Callable[[Column, Column], Column]) -> DataFrame:
    """Joins ever longer halves of the array in each row. `other` says which place in the other half each one merges with."""
    def join(half: int) -> Callable[[Column, Column], Column]:
        def one(own: Column, i: Column) -> Column:
            met = F.try_element_at(column, (other(i, half) + 1).cast("int"))
            return F.when(met.isNull(), own).otherwise(merged(met, own))
        return one

    for half in _halves(RUN // 2):
        rows = rows.withColumn(column, F.transform(column, join(half)))
    return rows


def _across(rows: DataFrame, most: int, other: Callable[[Column, int], Column], gift: Column, column: str, merged: Column) -> DataFrame:
    """Joins ever longer halves of conversations. `other` names the run in the other half that gives `gift`, if any."""
    for half in _halves(most):
        gifts = rows.select("conv_id", F.col("run").alias("other"), gift.alias("gift"))
        met = rows.withColumn("other", other(F.col("run"), half)).join(gifts, ["conv_id", "other"], "left")
        rows = stored(met.withColumn(column, F.when(F.col("gift").isNull(), F.col(column)).otherwise(merged)).drop("other", "gift"))
    return rows


def _upper_end(place: Column, half: int) -> Column:
    """For a place in a lower half, the last place of the upper half before it; else null."""
    return F.when(place.bitwiseAND(F.lit(half)) != 0, place - place % half - 1)


def _lower_start(place: Column, half: int) -> Column:
    """For a place in an upper half, the first place of the lower half after it; else null."""
    return F.when(place.bitwiseAND(F.lit(half)) == 0, place - place % half + half)


def _name_prefixes(runs: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Names every prefix. Returns conversations of one run, the longer ones, and the last run of all."""
    runs = _within(runs, "names", _upper_end, _name)
    runs = stored(runs.withColumn("before", F.lit(None).cast("binary")))
    most = runs.agg(F.max("run")).first()[0] or 0
    if not most:
        return runs, None, 0
    long_ids = runs.where("run > 0").select("conv_id").distinct()
    named = _across(runs.join(long_ids, "conv_id", "left_semi"), most, _upper_end, F.element_at("names", -1), "names",
                    F.transform("names", lambda name: _name(F.col("gift"), name)))
    ends = named.select("conv_id", (F.col("run") + 1).alias("run"), F.element_at("names", -1).alias("before"))
    return runs.join(long_ids, "conv_id", "left_anti"), stored(named.drop("before").join(ends, ["conv_id", "run"], "left")), most


def _add(a: Column, b: Column) -> Column:
    return F.struct((a["saved"] + b["saved"]).alias("saved"), (a["leaves"] + b["leaves"]).alias("leaves"))


def _graft(runs: DataFrame, values: DataFrame) -> DataFrame:
    """Puts each node's own value into the run of its smallest conversation and adds it to all turns above, within the run.

    That conversation is the smallest one of all its deeper nodes too, so its values fill the end of its runs.
    """
    run = F.floor(F.col("depth") / RUN).alias("run")
    own = values.groupBy("conv_id", run).agg(F.sort_array(F.collect_list(F.struct("depth", "saved", "leaves"))).alias("own"))
    none = F.struct(F.lit(0).cast("long").alias("saved"), F.lit(0).cast("long").alias("leaves"))
    own = own.withColumn("own", F.transform("own", lambda x: F.struct(x["saved"].alias("saved"), x["leaves"].alias("leaves"))))
    filled = F.when(F.col("own").isNull(), F.array_repeat(none, F.size("names"))).otherwise(
        F.concat(F.array_repeat(none, F.size("names") - F.size("own")), "own"))
    runs = runs.join(own, ["conv_id", "run"], "left").withColumn("totals", filled).drop("own", "sizes", "before")
    return _within(runs, "totals", _lower_start, _add)


def _digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the sorted ids of the conversations that end there.

    A digest takes its input in order, so a node's ids go through one task, but as a stream of texts of IDS ids.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            found = []
            for depth, name, ids in zip(*(batch.column(k).to_pylist() for k in ("depth", "name", "ids"))):
                if node == (depth, name):
                    sha.update(b",")
                else:
                    if node:
                        found.append((*node, sha.hexdigest()))
                    node, sha = (depth, name), hashlib.sha256()
                sha.update(ids.encode())
            yield rows(found)
        if node:
            yield rows([(*node, sha.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        depths, names, shas = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(depths, pa.int64()), pa.array(names, pa.binary()), pa.array(shas, pa.string())], names=[*NODE, "ends_sha256"])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("part")).agg(ids.alias("ids"))
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(digest, "depth long, name binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one (the root, at depth 0) included.

    turns needs conv_id (an integer), turn, role and text; rank_turns says how turns are ordered. `conversations` may
    name further conversations by conv_id, which have no turns and end at the root. Other columns are ignored. Without
    any conversation there is no node.

    Returns conv_id (the smallest conversation that starts so), depth, parent_conv_id, n_convs (conversations that start
    so), n_children, n_leaves (childless nodes in the subtree), saved_tokens (characters that need not be processed again
    in the subtree when each node is processed once) and ends_sha256 (of the ids of the conversations that end here,
    ascending and comma-joined).
    """
    short, longer, most = _name_prefixes(_runs(turns, conversations))
    paths = short if longer is None else short.unionByName(longer)

    depth = F.col("run") * RUN + F.col("i")
    above = F.when(F.col("i") > 0, F.try_element_at("names", F.col("i"))).otherwise(F.col("before"))
    steps = (paths.select("conv_id", "run", "names", "before", F.posexplode(F.arrays_zip("names", "sizes")).alias("i", "turn"))
             .select("conv_id", depth.alias("depth"), F.col("turn.names").alias("name"), F.col("turn.sizes").alias("size"), above.alias("above")))
    nodes = stored(steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("above").alias("above")))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    values = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves"))
    grafted = _graft(short, values)
    if longer is not None:
        below = _across(stored(_graft(longer, values)), most, _lower_start, F.element_at("totals", 1), "totals",
                        F.transform("totals", lambda total: _add(total, F.col("gift"))))
        grafted = grafted.unionByName(below)
    totals = (grafted.select("run", F.posexplode(F.arrays_zip("names", "totals")).alias("i", "turn"))
              .groupBy(depth.alias("depth"), F.col("turn.names").alias("name"))
              .agg(F.sum("turn.totals.leaves").alias("n_leaves"), F.sum("turn.totals.saved").alias("saved_tokens")))

    last = F.max(F.struct((F.col("run") * RUN + F.size("names") - 1).alias("depth"), F.element_at("names", -1).alias("name"))).alias("last")
    ends = _digests(paths.groupBy("conv_id").agg(last).select("conv_id", "last.*"))
    whole = nodes.join(totals, NODE).join(ends, NODE, "left")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (whole.join(parents, ["depth", "above"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
