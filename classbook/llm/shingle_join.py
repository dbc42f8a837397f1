"""Exact Jaccard join of documents on their word shingles.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded number of shingles. The shingle universe
is partitioned into more segments than that, so some segments hold the same shingles in both sets. Sets are indexed
by their segments' contents, with a partition for each band of sizes. A set needs to name only as many segments as
may differ plus one, and names the cheapest: those with the rarest contents, in an order that all sets share. Large
sets name a few more, so that similar ones have several in common. Where
short texts are mostly made of common passages, fewer and larger segments with their one-deletion neighbourhoods cost
less; the band's statistics decide. Candidates are then verified exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from classbook.llm.families import find_families, shared_keys, texts_of
from classbook.llm.storage import stored
from classbook.llm.text import Texts, chunks, mix, shingle_sets

WORDS = 5
#: Similarity from which documents are linked, in percent.
PERCENT = 80
#: Similarity from which documents are compared in blocks with all that is close to the same document.
CLOSE_PERCENT = 40
#: The most frequent shingles of the corpus that are known to be costly.
COMMON_SHINGLES = 1 << 16


def _band(size: int) -> int:
    """Sizes from 2^k to 2^(k+1)-1 are band k."""
    return size.bit_length() - 1


def _most_different(size: int, other: int, percent: int) -> int:
    """How many shingles two sets of these sizes may differ in and still reach the threshold."""
    return (size + other) * (100 - percent) // (100 + percent)


def _shared(band: int, nearby: set[int]) -> int:
    """How many keys similar sets have in common if the larger one lies in this band."""
    return 1 if band in nearby else 1 + (2 << band) // 32


def _node(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds and shingles of each text, and a hash of the set that names it (0 for an empty set)."""
    bounds, shingles = shingle_sets(texts, width)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    sizes = np.diff(bounds)
    names = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
    return bounds, shingles, np.where(sizes > 0, names, 0).astype(np.uint64).view(np.int64)


def _measure(docs: DataFrame, width: int) -> DataFrame:
    """Each document's set size and name, and per batch the shingles that several of its sets share."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            bounds, shingles, names = _node(Texts(batch.column("text")), width)
            _, first = np.unique(names, return_index=True)
            once = np.zeros(len(names), bool)
            once[first] = True
            values, counts = np.unique(shingles[np.repeat(once, np.diff(bounds))], return_counts=True)
            values, counts = values[counts > 2], counts[counts > 2]
            known = values if len(values) else np.zeros(1, np.uint64)
            hits = np.concatenate([[0], np.cumsum(known[np.searchsorted(known, shingles).clip(max=len(known) - 1)] == shingles)])
            common = [list(zip(values.view(np.int64).tolist(), counts.tolist()))] + [None] * (len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(bounds)), pa.array(names), pa.array(hits[bounds[1:]] - hits[bounds[:-1]]),
                 pa.array([c and [{"shingle": s, "sets": n} for s, n in c] for c in common], pa.list_(pa.struct([("shingle", pa.int64()), ("sets", pa.int64())])))],
                names=["doc_id", "text_key", "n_shingles", "node", "n_common", "common"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        measure, f"doc_id {key}, text_key long, n_shingles long, node long, n_common long, common array<struct<shingle: long, sets: long>>"))


def _neighbourhood_bands(measured: DataFrame, percent: int) -> set[int]:
    """The bands where one-deletion neighbourhoods are expected to cost less than single segments.

    The cost of a way is the keys that a set names, plus the unrelated sets that it meets at them: a key meets one
    when all of its shingles are common ones.
    """
    band = F.floor(F.log2(F.col("n_shingles").cast("double"))).cast("int")
    rows = measured.where("n_shingles > 0").groupBy(band.alias("band")).agg(
        F.countDistinct("node"), F.avg("n_shingles"), F.sum("n_common") / F.sum("n_shingles")).collect()
    chosen = set()
    for band, sets, size, common in rows:
        differ = _most_different(int(size), int(size), percent)
        segments, halved = differ + 1, differ // 2 + 1
        single = segments * (1 + sets * common ** (size / segments) / segments)
        nearby = (size + halved) * (1 + sets * common ** max(1, size / halved - 1) / halved)
        if differ and nearby < single:
            chosen.add(band)
    return chosen


def segment_keys(shingles: np.ndarray, costs: np.ndarray, nearby: set[int], percent: int) -> np.ndarray:
    """The keys of one set: two sets of sufficient similarity have at least one in common."""
    size = len(shingles)
    largest = size * 100 // percent
    return np.concatenate([_keys_in_band(shingles, costs, band, nearby, percent, min(largest, (2 << band) - 1))
                           for band in range(_band(size), _band(largest) + 1)])


def _keys_in_band(shingles: np.ndarray, costs: np.ndarray, band: int, nearby: set[int], percent: int, largest: int) -> np.ndarray:
    """Keys for pairs whose larger set lies in this band; `largest` is the largest partner there."""
    top = (2 << band) - 1
    most = _most_different(top, top, percent)
    segments = most // 2 + 1 if band in nearby else most + most // 3 + 2
    hashes = mix(shingles + np.uint64(band + 1))
    place = (hashes % np.uint64(segments)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, hashes = place[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    contents, filled = np.add.reduceat(hashes, first), place[first]
    names = mix(np.arange(segments, dtype=np.uint64) + np.uint64((band + 1) << 40))
    if band in nearby:
        every = names.copy()
        every[filled] += contents
        sizes = np.diff(np.append(first, len(hashes)))
        without = names[place] + np.repeat(contents, sizes) - hashes
        return mix(np.concatenate([every, without]))
    needed = _most_different(len(shingles), largest, percent) + _shared(band, nearby)
    keys = mix(names[filled] + contents)
    cost = np.minimum.reduceat(costs[order], first)
    chosen = keys[np.lexsort((keys, cost))[:needed]]
    if len(chosen) < needed:
        empty = np.setdiff1d(np.arange(segments), filled)
        chosen = np.concatenate([chosen, np.sort(mix(names[empty]))[:needed - len(chosen)]])
    return chosen


def _index(docs: DataFrame, width: int, percent: int, common: np.ndarray, sets: np.ndarray, nearby: set[int]) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            bounds, shingles, names = _node(Texts(batch.column("text")), width)
            at = np.searchsorted(common, shingles).clip(max=len(common) - 1)
            costs = np.where(common[at] == shingles, sets[at], 0)
            _, first = np.unique(names, return_index=True)
            found = [(i, segment_keys(shingles[a:b], costs[a:b], nearby, percent))
                     for i, a, b in zip(first.tolist(), bounds[first].tolist(), bounds[first + 1].tolist()) if b > a]
            if found:
                counts = [len(keys) for _, keys in found]
                rows = np.repeat([i for i, _ in found], counts)
                keys = np.concatenate([keys for _, keys in found]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(names[rows]), pa.array(np.diff(bounds)[rows].astype(np.int32))],
                                                 names=["key", "node", "size"])

    return docs.select("text").mapInArrow(index, "key long, node long, size int")


def _named_texts(docs: DataFrame, width: int) -> DataFrame:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            _, _, names = _node(Texts(batch.column("text")), width)
            yield pa.RecordBatch.from_arrays([pa.array(names), batch.column("text")], names=["node", "text"])

    return docs.select("text").mapInArrow(name, "node long, text string")


def join_similar_documents(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: a hash of its text, its number of distinct shingles, and the smallest doc_id that links lead to.

    docs needs doc_id (integer) and text. Documents link when their shingle sets' Jaccard similarity is at least
    `percent` percent. Documents without words and those without an id link with nothing. Repeated rows and ids are
    kept. Shingles and sets are compared by 64-bit hashes.
    """
    measured = _measure(docs, width)
    top = (measured.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.sets").alias("sets"))
           .orderBy(F.desc("sets"), "shingle").limit(COMMON_SHINGLES).toPandas())
    common, sets = top["shingle"].to_numpy(np.int64).view(np.uint64), top["sets"].to_numpy(np.int64)
    order = np.argsort(common)
    common, sets = (common[order], sets[order]) if len(common) else (np.zeros(1, np.uint64), np.zeros(1, np.int64))
    named = docs.where("doc_id is not null")
    nearby = _neighbourhood_bands(measured, percent)
    members = shared_keys(_index(named, width, percent, common, sets, nearby))
    shared = F.array(*(F.lit(_shared(band, nearby)) for band in range(31)))

    def similar(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = []
        for column in ("text_a", "text_b"):
            # A text is often compared with many others in a row, and is cut into shingles once.
            texts = batch.column(column).dictionary_encode()
            bounds, shingles = shingle_sets(Texts(texts.dictionary), width)
            sets.append([shingles[bounds[i]:bounds[i + 1]] for i in texts.indices.to_pylist()])
        both = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)], np.int64)
        either = np.array([len(a) + len(b) for a, b in zip(*sets)], np.int64) - both
        return 100 * both >= percent * either, 100 * both >= CLOSE_PERCENT * either

    def block(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        bounds, shingles = shingle_sets(Texts(texts), width)
        sizes, values = np.diff(bounds), np.unique(shingles, return_inverse=True, return_counts=True)
        # Shingles of a single text never count as common.
        place = np.where(values[2] > 1, np.cumsum(values[2] > 1) - 1, -1)[values[1]]
        columns = [own[own >= 0] for own in np.split(place, bounds[1:-1])]
        holds = np.zeros((place.max(initial=0) + 1, len(texts)), np.uint8)
        for i, own in enumerate(columns):
            holds[own, i] = 1

        def similar_to(i: int, others: np.ndarray) -> np.ndarray:
            both = holds[columns[i]].sum(axis=0, dtype=np.int64)[others]
            return 100 * both >= percent * (sizes[i] + sizes[others] - both)

        return similar_to

    roots = find_families(members, texts_of(members, _named_texts(named, width)), similar, block,
                          lambda small, large: small * 100 >= large * percent,
                          lambda larger: F.get(shared, F.floor(F.log2(larger + 0.5)).cast("int")))
    found = measured.select("doc_id", "text_key", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = found.where("n_shingles > 0 and doc_id is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return found.join(smallest, "root", "left").select("doc_id", "text_key", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have the smallest doc_id of those that links lead to.

    Rows with the same id and text are one document. Documents that link with nothing stay.
    """
    others = join_similar_documents(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("id"), "text_key").distinct()
    rows = docs.select(F.struct("*").alias("record"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    return rows.join(others, ["id", "text_key"], "left_anti").dropDuplicates(["id", "text_key"]).select("record.*")
