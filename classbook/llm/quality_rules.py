"""Quality rules: fixed limits on a document's statistics, then boosted trees over the same statistics.

The trees learn from labelled documents (1 good, 0 bad) which mixtures of symbols, repeats, capitals and separators
mark junk. More symbols or repeats can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from classbook.llm.boosting import Trees, fit_trees
from classbook.llm.text import SPACES, Texts, chunks, mix, windows

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: The trees learn from so many labelled documents at most, chosen by a hash of the id.
LABELLED_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Each feature of the trees, and how a higher value may move the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "capitals": 0,
            "marks": -1, "digits": 0, "words_a_line": 0, "one_mark_words": 0}


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_IS_SYMBOL, _IS_MARK = _table(SYMBOLS), _table("!?;:=~^_@\\/{}[]()\"'`+-")
_IS_CAPITAL, _IS_DIGIT = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def text_statistics(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The counts (texts x COUNTS) and the features (texts x FEATURES) of each text."""
    size, data = len(texts), texts.bytes
    owner, starts, ends = texts.words()
    words = np.bincount(owner, minlength=size)
    in_word = ~SPACES[data]
    characters = texts.count(in_word & _STARTS_CHARACTER[data])
    symbols = texts.count(_IS_SYMBOL[data])

    lines, line_starts, line_ends = texts.lines()
    full = texts.between(in_word, line_starts, line_ends) > 0
    lines, line_hashes = lines[full], texts.hashes(line_starts[full], line_ends[full])
    n_lines = np.bincount(lines, minlength=size)
    line_keys = line_hashes ^ mix(lines.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(line_keys, return_index=True)
    duplicate_lines = n_lines - np.bincount(lines[first], minlength=size)

    first, threes = windows(owner, texts.hashes(starts, ends), 3)
    threes = threes ^ mix(owner[first].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(threes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(owner), bool)
    if len(twice):
        hits = first[twice[np.searchsorted(twice, threes).clip(max=len(twice) - 1)] == threes]
        for k in range(3):
            repeated[hits + k] = True
    repeats = np.bincount(owner[repeated], minlength=size)

    counts = np.stack([words, characters, symbols, duplicate_lines, repeats], axis=1).astype(np.int64)
    one_mark = (ends - starts == 1) & (_IS_SYMBOL | _IS_MARK)[data[starts]] if len(starts) else np.zeros(0, bool)
    per = lambda part, whole: part / np.maximum(whole, 1)
    features = np.stack([
        np.log1p(words), per(characters, words), per(symbols, characters), per(duplicate_lines, n_lines),
        per(repeats, words), per(texts.count(_IS_CAPITAL[data]), characters), per(texts.count(_IS_MARK[data]), characters),
        per(texts.count(_IS_DIGIT[data]), characters), np.log1p(per(words, n_lines)),
        per(np.bincount(owner[one_mark], minlength=size), words)], axis=1)
    return counts, features


def base_failures(counts: np.ndarray) -> np.ndarray:
    """Documents that are too short, or mostly made of repeated three-word passages."""
    words, repeats = counts[:, 0], counts[:, 4]
    return (words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * words)


def _labelled_features(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # At most `most` small rows, so they fit every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            _, features = text_statistics(Texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*map(pa.array, features.T), batch.column("label")], names=[*FEATURES, "label"])

    schema = ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    table = rows.mapInArrow(measure, schema).orderBy(*FEATURES, "label").limit(2 * most).toPandas().to_numpy(float)
    return table[:, :-1], table[:, -1]


def fit_quality_trees(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = LABELLED_ROWS) -> Trees:
    """Trees that tell good documents from bad ones by their statistics.

    docs needs doc_id and text, labels doc_id and a 0/1 column. Labels that are null or have no document are left
    out; without both kinds of label, the trees accept every document.
    """
    features, good = _labelled_features(docs, labels, label, most)
    if len(np.unique(good)) < 2:
        good = np.ones(1)
        features = np.zeros((1, len(FEATURES)))
    return fit_trees(features, good, np.array(list(FEATURES.values())))


def _judge(trees: Trees, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    counts, features = text_statistics(Texts(column))
    failed, score = base_failures(counts), 1 / (1 + np.exp(-trees.log_odds(features)))
    return counts, failed, score, ~failed & (score >= 0.5)


def quality_report(docs: DataFrame, trees: Trees) -> DataFrame:
    """One row per document: its counts, whether it fails the fixed limits, its score and whether it is kept.

    A null text counts as one without words and fails. Repeated ids give repeated rows.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            counts, failed, score, kept = _judge(trees, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(kept), pa.array(score)],
                                             names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean, score double"
    return docs.select("doc_id", "text").mapInArrow(report, schema)


def keep_good_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """The documents that pass, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield batch.filter(pa.array(_judge(trees, batch.column("text"))[3]))

    return docs.mapInArrow(keep, docs.schema)


