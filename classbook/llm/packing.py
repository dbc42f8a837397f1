"""Packing tokenised documents into training sequences of a fixed length.

Whole windows are cut off the front of long documents. What is left is cut into pieces of a quarter window at most,
and multiway differencing (Karmarkar-Karp) spreads each group of pieces over as few windows as hold them.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from classbook.llm.storage import stored
from classbook.llm.text import chunks

WINDOW = 1024
#: Windows that one group of pieces fills, on average.
GROUP_WINDOWS = 128
END_OF_DOCUMENT = 0
#: Tokens that the vocabulary has besides its byte pairs. They count wherever a text holds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# The vocabulary's public split pattern: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(text: str | None, folder: str | None = None) -> np.ndarray:
    """The document's token ids (unsigned 32-bit) with the closing id. A null text is empty."""
    ids = _encoding(folder or os.environ["TOKENIZER_DIR"]).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")


def difference(lengths: np.ndarray, ways: int) -> tuple[np.ndarray, np.ndarray]:
    """Karmarkar-Karp differencing: each length's part, and the parts' sums, which come out nearly equal.

    Every length starts as a partition of its own. The two partitions with the largest spread are merged, the
    fullest part of one with the emptiest part of the other, until one partition is left.
    """
    count = len(lengths)
    left, right = [-1] * count, [-1] * count
    heap = []
    for i, length in enumerate(lengths.tolist()):
        sums, nodes = np.zeros(ways, np.int64), np.full(ways, -1)
        sums[-1], nodes[-1] = length, i
        heap.append((-length, i, sums, nodes))
    heapq.heapify(heap)
    for turn in range(count, 2 * count - 1):
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = (nodes >= 0) & (others >= 0)
        merged = np.where(nodes >= 0, nodes, others)
        merged[both] = np.arange(len(left), len(left) + both.sum())
        left.extend(nodes[both].tolist())
        right.extend(others[both].tolist())
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), turn, sums - sums[0], merged[order]))
    part = [-1] * len(left)
    for i, node in enumerate(heap[0][3].tolist()):
        if node >= 0:
            part[node] = i
    for node in range(len(left) - 1, count - 1, -1):
        part[left[node]] = part[right[node]] = part[node]
    parts = np.array(part[:count])
    return parts, np.bincount(parts, lengths, ways).astype(np.int64)


def fill_windows(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Each length's window. There is one window more whenever the fullest would exceed its capacity."""
    ways = max(1, -(-int(lengths.sum()) // window))
    while True:
        parts, sums = difference(lengths, ways)
        if sums.max() <= window:
            return parts
        ways += 1


def _cut(total: int, window: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole windows first, then near-equal pieces of a quarter at most."""
    whole = total // window
    pieces = [(i * window, window) for i in range(whole)]
    rest, start = total - whole * window, whole * window
    count = -(-rest // (window // 4))
    cuts = [start + rest * i // count for i in range(count + 1)] if count else []
    return pieces + [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def pack_documents(docs: DataFrame, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: its token ids, where they start there, and their sequence and offset there.

    docs needs doc_id and text. Every token id lies in exactly one piece, pieces fill their sequence from offset 0
    without gaps, and no sequence is longer than the window. An empty or null text is its closing id alone. Rows
    with the same or a null doc_id are packed one by one. tokenizer_dir defaults to TOKENIZER_DIR on the executors.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row, whole = TaskContext.get().partitionId(), 0, 0
        for batch in chunks(batches, "text"):
            found, tokens = [], []
            for i, text in enumerate(batch.column("text")):
                ids = token_ids(text.as_py(), tokenizer_dir)
                tokens.append(ids)
                for start, length in _cut(len(ids), window):
                    full = length == window
                    found.append((i, start, length, crc32(ids[start:start + length].tobytes()), len(ids),
                                  ((task << 32) + whole) * 2 + 1 if full else None, (task << 32) + row))
                    whole += full
                row += 1
            at, *columns = zip(*found)
            # Pieces follow each other as the ids do, so their lengths cut the batch's ids.
            bounds = np.concatenate([[0], np.cumsum(columns[1])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(tokens).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), *(pa.array(c, pa.int64()) for c in columns), ids],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "row", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, row long, ids array<int>"))
    whole = pieces.where("sequence_id is not null").withColumn("offset", F.lit(0).cast("long"))
    rest = pieces.where("sequence_id is null").select("row", "start", "length")
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    groups = -(-tokens // (GROUP_WINDOWS * window)) or 1

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("start", "ascending")])
        lengths = table.column("length").to_numpy()
        parts = fill_windows(lengths, window)
        order = np.argsort(parts, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.searchsorted(parts[order], parts[order])
        offsets = np.empty_like(lengths)
        offsets[order] = ends - lengths[order] - (ends - lengths[order])[first]
        sequences = (table.column("group").to_numpy() * (GROUP_WINDOWS << 8) + parts) * 2
        return table.select(["row", "start"]).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    grouped = rest.withColumn("group", F.pmod(F.xxhash64("row", "start"), F.lit(groups)))
    # Only lengths are needed to find a place; the ids meet theirs afterwards, if anyone reads them.
    places = grouped.groupBy("group").applyInArrow(fill, "row long, start long, sequence_id long, offset long")
    packed = pieces.where("sequence_id is null").drop("sequence_id").join(places, ["row", "start"])
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    return whole.select(columns).unionAll(packed.select(columns))


def training_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence of packed pieces: its token ids in order, and the documents that they come from."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")))
