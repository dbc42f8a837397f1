"""Lines that repeat across documents, exactly or with a few edits.

A line is split into one more segment than the edits allowed, so that a line within that distance holds one of the
segments unchanged, near its place. Lines are indexed by their segments and probe the index with their own substrings
of the same length; lengths and places that the distance rules out are not probed. Candidates are verified by a banded
bit-parallel edit distance. Lines that lead to each other are one group, and its first line is the one that stays.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from classbook.llm.families import find_families, shared_keys, texts_of
from classbook.llm.storage import stored
from classbook.llm.text import SPACES, Texts, chunks, mix

#: Bytes that may be inserted, removed or changed between two lines that count as the same, and the length in bytes from
#: which both lines may differ so much. Shorter lines count as the same only if they are equal.
EDITS = ((1, 16), (2, 40))
#: Shorter lines stay in a text however often they occur: greetings, headings, single words.
LEAST_WORDS = 5
#: A document that keeps a smaller share of its words is a fragment, and goes.
LEAST_KEPT = 0.2


def edits_between(shorter: int) -> int:
    """The edits that two lines may differ in, given the length of the shorter one."""
    return max((edits for edits, least in EDITS if shorter >= least), default=0)


def within_edits(a: bytes, b: bytes, most: int) -> bool:
    """Whether `most` edits turn a into b.

    Bit i of state d says that the first i bytes of a can become the part of b read so far by d edits. Only a band of
    2 * most + 1 bits around the diagonal can matter.
    """
    if abs(len(a) - len(b)) > most:
        return False
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    same = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - same], b[:len(b) - same]
    if not a or not b:
        return len(a) + len(b) <= most
    places: dict[int, int] = {}
    for i, byte in enumerate(a):
        places[byte] = places.get(byte, 0) | 2 << i
    states = [(2 << d) - 1 for d in range(most + 1)]
    for j, byte in enumerate(b, 1):
        band = ((1 << 2 * most + 1) - 1) << max(0, j - most)
        if j < most:
            band = (1 << j + most + 1) - 1
        match, before, after = places.get(byte, 0), 0, 0
        for d, state in enumerate(states):
            after = (state << 1 & match | before | before << 1 | after << 1) & band
            before, states[d] = state, after
        if not after:
            return False
    return bool(states[most] >> len(a) & 1)


def _segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each of the edits + 1 segments of lines of these lengths; the last ones are longer."""
    short, longer = length // (edits + 1), length % (edits + 1)
    return [(i * short + np.maximum(0, i - (edits + 1 - longer)), short + (i >= edits + 1 - longer)) for i in range(edits + 1)]


def _line_keys(texts: Texts, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of lines, and which line each belongs to. Lines within the distance of each other share a key."""
    length, rows = ends - starts, np.arange(len(starts))
    keys, whose = [], []
    for shorter in range(edits + 1):
        for i, (place, size) in enumerate(_segments(length - shorter, edits)):
            # How far the segment can have moved: i edits at most before it, edits - i after it.
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                begin = place + move
                fits = (begin >= 0) & (begin + size <= length)
                first = (starts + begin)[fits]
                name = mix((((length - shorter) * (edits + 1) + i) * len(EDITS) + edits)[fits].astype(np.uint64))
                keys.append(mix(texts.hashes(first, first + size[fits]) + name))
                whose.append(rows[fits])
    return np.concatenate(keys), np.concatenate(whose)


def _full_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines that hold a word: text, number in the text, start, end, and a hash that names the line."""
    owner, starts, ends = texts.lines()
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    full = texts.between(~SPACES[texts.bytes], starts, ends) > 0
    owner, number, starts, ends = owner[full], number[full], starts[full], ends[full]
    return owner, number, starts, ends, texts.hashes(starts, ends).view(np.int64)


def _different(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different line that may differ from an equal one, once: start, end, name."""
    _, _, starts, ends, names = _full_lines(texts)
    long = ends - starts >= min(least for _, least in EDITS)
    names, first = np.unique(names[long], return_index=True)
    return starts[long][first], ends[long][first], names


def _all_keys(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of lines for each number of edits. A line needs them up to the length where more edits take over."""
    found, upto = [], [least for _, least in EDITS[1:]] + [None]
    for (edits, least), next_least in zip(EDITS, upto):
        length = ends - starts
        rows = np.flatnonzero((length >= least) & (length < next_least + edits if next_least else True))
        keys, whose = _line_keys(texts, starts[rows], ends[rows], edits)
        found.append((keys, rows[whose]))
    keys, whose = zip(*found)
    return np.concatenate(keys), np.concatenate(whose)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that holds a word, with its group and whether another line of the group comes first.

    docs needs doc_id and text. Returns doc_id, row (a number for the document's row), row_key (a hash of its id and
    text), line (the number in the text), words, words_group and repeated. The first line of a group is the one in the
    smallest doc_id (nulls last), and of repeated rows in one of them. Null and empty texts have no lines.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            owner, number, starts, ends, names = _full_lines(texts)
            first = texts.words()[1]
            words = np.searchsorted(first, ends) - np.searchsorted(first, starts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), batch.column("row_key").take(pa.array(owner)), pa.array(row + owner),
                                              pa.array(number.astype(np.int32)), pa.array(words.astype(np.int32)), pa.array(names)],
                                             names=["doc_id", "row_key", "row", "line", "words", "node"])
            row += batch.num_rows

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            starts, ends, names = _different(texts)
            keys, whose = _all_keys(texts, starts, ends)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(names[whose]), pa.array((ends - starts)[whose].astype(np.int32))],
                                             names=["key", "node", "size"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            starts, ends, names = _different(texts)
            data = texts.bytes.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()).cast(pa.string())],
                                             names=["node", "text"])

    def same(a: bytes, b: bytes) -> bool:
        return within_edits(a, b, edits_between(min(len(a), len(b))))

    def similar(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        linked = np.array([same(a.encode(), b.encode()) for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())], bool)
        return linked, np.ones(len(linked), bool)  # they share a segment, a third of their length

    def block(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        lines = [line.encode() for line in texts.to_pylist()]
        most = max(edits for edits, _ in EDITS)
        # An edit changes how often two bytes occur, at most, so most lines need no closer look.
        uses = np.stack([np.bincount(np.frombuffer(line, np.uint8) % 64, minlength=64) for line in lines]).astype(np.int32)

        def similar_to(i: int, others: np.ndarray) -> np.ndarray:
            fits = np.abs(uses[others] - uses[i]).sum(axis=1) <= 2 * most
            fits[fits] = [same(lines[i], lines[j]) for j in others[fits].tolist()]
            return fits

        return similar_to

    def sizes_fit(small: Column, large: Column) -> Column:
        return large - small <= reduce(lambda rest, rule: F.when(small >= rule[1], rule[0]).otherwise(rest), EDITS, F.lit(0))

    lines = stored(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(
        split, f"doc_id {key}, row_key long, row long, line int, words int, node long"))
    members = shared_keys(docs.select("text").mapInArrow(index, "key long, node long, size int"))
    texts = texts_of(members, docs.select("text").mapInArrow(name, "node long, text string"))
    roots = find_families(members, texts, similar, block, sizes_fit)
    grouped = lines.join(roots, "node", "left").withColumn("words_group", F.coalesce("root", "node"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "line")
    groups = grouped.groupBy("words_group").agg(F.count("*").alias("uses"), F.min(place).alias("first")).where("uses > 1").drop("uses")
    return grouped.join(groups, "words_group", "left").select(
        "doc_id", "row", "row_key", "line", "words", "words_group", F.coalesce(F.col("first") != place, F.lit(False)).alias("repeated"))


def line_report(docs: DataFrame) -> DataFrame:
    """One row per document with lines: how many hold a word, and the numbers of those that repeat an earlier one.

    Repeated rows are reported one by one, and the lines of all but one of them are repeats.
    """
    numbers = F.array_sort(F.collect_list(F.when(F.col("repeated"), F.col("line"))))
    return (repeated_lines(docs).groupBy("row", "doc_id").agg(F.count("*").alias("n_lines"), numbers.alias("repeated_lines"))
            .select("doc_id", "n_lines", F.size("repeated_lines").cast("long").alias("n_repeated"), "repeated_lines"))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, least_kept: float = LEAST_KEPT) -> DataFrame:
    """The documents, with all their columns, without their repeated lines of at least so many words.

    Documents of which too little is left go as a whole. Rows with the same id and text are one document, of which
    one row stays. Documents without words stay as they are.
    """
    gone = F.col("repeated") & (F.col("words") >= least_words)
    rows = repeated_lines(docs).groupBy("row_key", "row").agg(
        F.sum(F.when(gone, 0).otherwise(F.col("words"))).alias("left"), F.sum("words").alias("words"), F.collect_list(F.when(gone, F.col("line"))).alias("gone"))
    # Of repeated rows, the one that keeps its lines counts.
    best = (rows.groupBy("row_key").agg(F.max(F.struct("left", "words", "gone")).alias("best"), F.count("*").alias("copies"))
            .where("copies > 1 or size(best.gone) > 0").select("row_key", "best.*", "copies"))
    found = docs.select(F.struct("*").alias("record"), F.xxhash64("doc_id", "text").alias("row_key")).join(best, "row_key", "left")
    kept = F.array_join(F.filter(F.split("record.text", "\n", -1), lambda _, i: ~F.array_contains("gone", i)), "\n")
    found = (found.where(F.col("left").isNull() | (F.col("left") >= least_kept * F.col("words")))
             .withColumn("record", F.col("record").withField("text", F.when(F.size("gone") > 0, kept).otherwise(F.col("record.text")))))
    once = found.where("copies is null or copies = 1").select("record.*")
    return once.unionAll(found.where("copies > 1").dropDuplicates(["row_key"]).select("record.*"))
