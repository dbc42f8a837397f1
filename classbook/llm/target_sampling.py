"""Documents drawn in proportion to how much more likely their words are in target text than in all text.

Words and runs of words are counted in hashed buckets, once for the target and once for all documents. A document's
weight is the mean log ratio of the two over its features. With Gumbel noise on top, the highest scores are a draw
without replacement.

Texts are taken in batches: joined with a separator that no text can hold, one regular expression finds all their
words, and the separators' places tell which runs of words would cross from one document into the next.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from classbook.llm.storage import stored
from classbook.llm.text import chunks

BUCKETS = 10_000
#: A byte that UTF-8 never uses. Words are ASCII letters and digits and all other characters beyond ASCII.
SEPARATOR = b"\xff"
TOKEN = re.compile(rb"\xff|[0-9a-z\x80-\xfe]+")
#: Scores are whole thousandths of a natural logarithm.
SCALE = 1000


def features(texts: list[bytes], longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, and the text and bucket of each run of 1 to `longest` words, A-Z lower-cased.

    A run's bucket is the CRC-32 of its words, joined by single spaces, modulo the number of buckets.
    """
    tokens = TOKEN.findall(SEPARATOR.join([*texts, b""]).lower())
    ends = np.flatnonzero(np.fromiter(map(SEPARATOR.__eq__, tokens), bool, len(tokens)))  # one after each text
    codes = list(map(crc32, tokens))
    owner = np.searchsorted(ends, np.arange(len(tokens)))
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    owners, found = [owner[is_word]], [np.array(codes, np.int64)[is_word]]
    for width in range(2, longest + 1):
        codes = [crc32(word, crc32(b" ", code)) for code, word in zip(codes, tokens[width - 1:])]
        first = np.arange(len(codes))
        inside = is_word[:len(codes)] & (np.searchsorted(ends, first) == np.searchsorted(ends, first + width - 1)) & is_word[width - 1:]
        owners.append(owner[:len(codes)][inside])
        found.append(np.array(codes, np.int64)[inside])
    return np.bincount(owners[0], minlength=len(texts)), np.concatenate(owners), np.concatenate(found) % buckets


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()


def feature_counts(rows: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends its sums, so no more than that is moved."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in chunks(batches, "text"):
            sums += np.bincount(features(_texts(batch), longest, buckets)[2], minlength=buckets)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], names=["bucket", "uses"])

    counts = np.zeros(buckets, np.int64)
    for bucket, uses in rows.select("text").mapInArrow(count, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses")).collect():
        counts[bucket] = uses
    return counts


def gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's smoothed log ratio of its share in the target to its share in all text, in whole thousandths."""
    size = len(everywhere)
    all_uses, target_uses = float(everywhere.sum() + size), float(target.sum() + size)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_uses / ((s + 1.0) * target_uses)))
                     for s, t in zip(everywhere.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise that depends on the document's id and the seed alone, so that a draw can be repeated."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(even)))


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                       buckets: int = BUCKETS, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, and its rank if it is drawn (1 for the highest score).

    Of the documents with at least `least_words` words, the given percentage is drawn. docs needs doc_id and text,
    target needs text; other columns are ignored. A null text has no words and weighs 0. Rows that share an id are
    drawn one by one; an empty id counts as an empty string in the noise. Without target text, no word is preferred
    for its meaning: only the smoothing tells buckets apart. An empty table gives no rows.
    """
    gain = gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words, owner, found = features(_texts(batch), longest, buckets)
            uses = np.bincount(owner, minlength=batch.num_rows)
            # bincount adds doubles, exact here: sums of whole numbers far below 2 ** 53.
            sums = np.bincount(owner, gain[found], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(uses), pa.array(sums // np.maximum(uses, 1)), pa.array(words >= least_words)],
                                             names=["doc_id", "n_features", "weight", "eligible"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, eligible boolean")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    return _rank_highest(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _rank_highest(scored: DataFrame, percent: int) -> DataFrame:
    """Ranks the given percentage of eligible rows, ties going to the smaller id.

    Scores are whole numbers in a range that the logarithms bound, so there are some ten thousand of them at any
    size: the number of rows above each score is summed here, and only rows of one score are sorted together.
    """
    counts = sorted(scored.where("eligible").groupBy("score").count().collect(), reverse=True)
    drawn, above = sum(size for _, size in counts) * percent // 100, []
    before = 0
    for score, size in counts:
        if before >= drawn:
            break
        above.append((score, before))
        before += size
    known = F.broadcast(scored.sparkSession.createDataFrame(above, "score long, above long"))
    marked = scored.join(known, "score", "left")
    near = F.col("eligible") & F.col("above").isNotNull()
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_first()))
    ranked = marked.where(near).withColumn("place", place)
    ranked = ranked.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")
    return ranked.unionByName(marked.where(~near).withColumn("rank", F.lit(None).cast("long")))


def draw_like_target(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents with all their columns. Rows that share an id are drawn together, if one of them is."""
    drawn = sample_like_target(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    rows = docs.select(F.struct("*").alias("record"), F.col("doc_id").alias("id"))
    return rows.join(drawn, rows["id"].eqNullSafe(drawn["drawn_id"]), "left_semi").select("record.*")
