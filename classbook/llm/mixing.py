"""Mixing sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent between 0 (all sources alike) and 1 (as they
are). Bisection finds the exponent that meets a limit on repetition or a target entropy. Each source then gets a
token budget, met by whole passes over its documents and a last pass over part of its blocks in random order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Blocks of each source, dealt by a hash of the text. The last pass ends with the block that comes closest to the budget.
BLOCKS = 64
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Weights:
    exponent: float
    shares: np.ndarray
    repeats: np.ndarray


def temperature_weights(tokens: np.ndarray, most_repeats: float | None = None, entropy: float | None = None) -> Weights:
    """The sources' shares of the mixture, and how often each source's tokens are then used.

    The source that would be used least is used exactly once, so nothing is left out. With most_repeats, the
    exponent is the smallest at which no source is used more often than that. With entropy (in nats), it is the
    one whose shares have that entropy, or the nearest that exists.
    """
    natural = tokens / tokens.sum()

    def shares(exponent: float) -> np.ndarray:
        powers = natural ** exponent
        return powers / powers.sum()

    def repeats(exponent: float) -> np.ndarray:
        rates = shares(exponent) / natural
        return rates / rates.min()

    def too_flat(exponent: float) -> bool:
        if most_repeats is not None and repeats(exponent).max() > most_repeats:
            return True
        found = shares(exponent)
        return entropy is not None and -(found * np.log(found)).sum() > entropy

    low, high = 0.0, 1.0
    if not too_flat(low):
        high = low
    for _ in range(60 if high else 0):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return Weights(high, shares(high), repeats(high))


def mix_sources(docs: DataFrame, most_repeats: float | None = None, entropy: float | None = None, seed: int = 0,
                source: str = "source", text: str = "text") -> DataFrame:
    """The mixture: each document in a column `record` once per use, with its pass and its block's place in that pass.

    Documents without a source are a source of their own. Documents without words have no tokens and follow their
    block. Sorting by pass, place and a hash gives the training order of a source.
    """
    spark = docs.sparkSession
    tokens = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(text)), F.lit(BLOCKS)).cast("int")
    # One row per source and block: as many as there are sources, whatever the number of documents.
    sizes = (docs.select(F.col(source).alias("source"), block.alias("block"), tokens.alias("tokens"))
             .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).toPandas())
    plan = _block_plan(sizes, most_repeats, entropy, seed)
    plan = spark.createDataFrame(plan, f"from_source {docs.schema[source].dataType.simpleString()}, from_block int, uses int, place int")
    rows = docs.select(F.struct("*").alias("record"), F.col(source).alias("source"), block.alias("block"))
    return (rows.join(plan, rows["source"].eqNullSafe(plan["from_source"]) & (rows["block"] == plan["from_block"]))
            .select("record", "place", F.explode(F.sequence(F.lit(1), "uses")).alias("pass")))


def _block_plan(sizes, most_repeats, entropy, seed) -> list[tuple]:
    """For each source and block, how often it is used and its place in the passes."""
    if not len(sizes):
        return []
    keys = [None if key is None or key != key else key for key in sizes["source"].tolist()]
    by_source: dict = {}
    for key, block, tokens in zip(keys, sizes["block"].tolist(), sizes["tokens"].tolist()):
        by_source.setdefault(key, []).append((block, tokens))
    names = sorted(by_source, key=lambda name: (name is None, str(name)))
    totals = np.array([sum(tokens for _, tokens in by_source[name]) for name in names], float)
    filled = totals > 0
    repeats = np.ones(len(names))
    if filled.any():
        repeats[filled] = temperature_weights(totals[filled], most_repeats, entropy).repeats
    plan = []
    for i, name in enumerate(names):
        blocks = sorted(by_source[name])
        np.random.default_rng([seed, i]).shuffle(blocks)
        passes, part = divmod(repeats[i] + 1e-9, 1)
        done = np.cumsum([tokens for _, tokens in blocks])
        budget = part * totals[i]
        more = int(np.argmin(np.abs(np.concatenate([[0], done]) - budget))) if budget > 0 else 0
        plan += [(name, int(block), int(passes) + (place < more), place) for place, (block, _) in enumerate(blocks)]
    return plan
