"""Choosing documents that resemble target text, by importance resampling on hashed n-grams.

Two generative models give the probability of each hashed word or word pair: one for the target text, one for all
text. A document's weight is the log of the ratio of its probabilities. Adding Gumbel noise and keeping the largest k
draws k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from classbook.llm.storage import stored
from classbook.llm.text import Texts, chunks, mix, windows

#: Words and pairs of words have features of their own: the many different pairs would hide rare telling words.
WORD_FEATURES, PAIR_FEATURES = 1 << 17, 1 << 14
FEATURES = WORD_FEATURES + PAIR_FEATURES
#: The target model is mixed with this much of the model of all text, which covers n-grams the target lacks.
PRIOR = 0.2
#: Smaller log ratios come from the mix of languages and topics, and would add up over long documents; they count as 0.
LEAST_RATIO = 0.3
#: The target model learns from so many labelled documents at most, chosen by a hash of the id.
TARGET_DOCUMENTS = 20_000


def hashed_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words and pairs of neighbouring words, A-Z lower-cased: the text that each lies in, and its feature."""
    owner, starts, ends = texts.words()
    words = texts.hashes(starts, ends, fold_case=True)
    first, pairs = windows(owner, words, 2)
    features = np.concatenate([words % np.uint64(WORD_FEATURES), pairs % np.uint64(PAIR_FEATURES) + np.uint64(WORD_FEATURES)])
    return np.concatenate([owner, owner[first]]), features.astype(np.int64)


def target_documents(labels: DataFrame, most: int = TARGET_DOCUMENTS) -> tuple[DataFrame, float]:
    """Ids of good, non-toxic labelled documents, at most so many, and the share of these among all labelled ones."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min(good.cast("int")).alias("target")))
    share = known.agg(F.avg("target")).first()[0]
    chosen = known.where("target = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "target")
    return chosen, 1.0 if share is None else share


def log_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """For each feature, the log of its probability in target documents over that in all documents.

    Common ratios lie near 0: the mean over target text is taken off, and what is then small is cut to 0. So a
    document typical of the target weighs about nothing at any length.
    """
    # At most TARGET_DOCUMENTS ids.
    marked = docs.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left").select("text", "target")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everywhere, wanted = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
        for batch in chunks(batches, "text"):
            # Once a text: else a few texts that repeat themselves would make ordinary words look bad.
            owner, features = hashed_ngrams(Texts(batch.column("text")))
            owner, features = np.divmod(np.unique(owner * FEATURES + features), FEATURES)
            is_target = batch.column("target").fill_null(0).to_numpy(zero_copy_only=False) > 0
            everywhere += np.bincount(features, minlength=FEATURES)
            wanted += np.bincount(features[is_target[owner]], minlength=FEATURES)
        seen = np.flatnonzero(everywhere)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(everywhere[seen]), pa.array(wanted[seen])], names=["feature", "everywhere", "wanted"])

    counted = marked.mapInArrow(count, "feature long, everywhere long, wanted long")
    sums = counted.groupBy("feature").agg(F.sum("everywhere"), F.sum("wanted")).collect()
    counts = np.zeros((2, FEATURES))
    for feature, everywhere, wanted in sums:
        counts[:, feature] = (everywhere, wanted)
    if not counts[1].any():
        return np.zeros(FEATURES)
    raw = (counts[0] + 1) / (counts[0] + 1).sum()
    wanted = counts[1] + PRIOR * counts[1].sum() * raw
    ratios = np.log(wanted / wanted.sum() / raw)
    ratios -= (counts[1] * ratios).sum() / counts[1].sum()
    return np.sign(ratios) * np.maximum(np.abs(ratios) - LEAST_RATIO, 0)


def smallest_kept(rows: DataFrame, column: str, count: int) -> float:
    """The count-th largest value of a column: counts in ever narrower ranges, never all values in one place."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    steps = 4096
    while low is not None and low < high:
        width = (high - low) / steps
        inside = rows.where(F.col(column).between(low, high))
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(steps - 1))
        parts = inside.groupBy(step.alias("step")).agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, size, low, high in sorted(parts, reverse=True):
            if size >= count:
                break
            count -= size
        if len(parts) == 1 and width == 0:
            break
    return -np.inf if low is None else low


def resample_documents(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """One row per document: its number of n-grams, its log weight, and whether it is among the share drawn.

    docs needs doc_id and text; target has doc_id and a column `target` of ones. Null and empty texts weigh nothing
    and are never drawn. Rows with the same id are drawn one by one. Without target documents, all weigh the same.
    """
    ratios = log_ratios(docs, target)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = np.uint64(TaskContext.get().partitionId() << 40)
        for batch in chunks(batches, "text"):
            owner, features = hashed_ngrams(Texts(batch.column("text")))
            weight = np.bincount(owner, ratios[features], batch.num_rows).astype(float)
            ngrams = np.bincount(owner, minlength=batch.num_rows)
            keys = mix(np.arange(batch.num_rows, dtype=np.uint64) + row + mix(np.full(1, seed, np.uint64)))
            row += np.uint64(batch.num_rows)
            noise = -np.log(-np.log(((keys >> np.uint64(12)).astype(float) + 0.5) / 2.0 ** 52))
            drawn = pa.array(weight + noise, mask=ngrams == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ngrams), pa.array(weight), drawn], names=["doc_id", "n_ngrams", "log_weight", "draw"])

    key = docs.schema["doc_id"].dataType.simpleString()
    weighed = stored(docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {key}, n_ngrams long, log_weight double, draw double"))
    filled = weighed.where("draw is not null")
    least = smallest_kept(filled, "draw", max(1, round(share * filled.count())))
    kept = F.coalesce(F.col("draw") >= F.lit(float(least)), F.lit(False))
    return weighed.select("doc_id", "n_ngrams", "log_weight", kept.alias("kept"))
