"""Secrets in texts: known forms by pattern, and other random-looking strings by a battery of randomness tests.

Everything runs as Spark SQL functions. A candidate string's encoding is inferred from its characters. Three tests
ask how far it is from uniformly random characters of that alphabet: chi-squared of the character counts, the number
of runs above and below the alphabet's middle, and the correlation of neighbours. Ordinary text is further away the
longer it is, which turns the sum of the three into a p-value for "this is ordinary text". Ordinary text also seldom
keeps to the hexadecimal digits, the less so the longer it is. False discoveries are then controlled over all candidates
of the corpus (Benjamini-Hochberg).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from classbook.llm.storage import stored

KEY_AND_VALUE = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A whole run of at least the stated length, so the shorter runs need no match of their own.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_VALUE = 8
#: Expected share of ordinary strings among those reported as random.
FALSE_DISCOVERIES = 0.01
#: Chance that two characters of ordinary text are the same.
TEXT_COINCIDENCE = 0.06
KINDS = ["assign", "access", "hex", "random"]

# The forms that infer an encoding, and its alphabet in code order. The last one takes all other strings.
ENCODINGS = [
    (r"^(?=.*[a-f])(?=.*[0-9])[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[A-F])(?=.*[0-9])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[A-Z])(?=.*[2-7])[A-Z2-7]+=*$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^(?=.*[A-Z])(?=.*[0-9])[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^(?=.*[a-z])(?=.*[0-9])[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^(?=.*[a-z])(?=.*[0-9])[a-z0-9_-]+$", "-0123456789_abcdefghijklmnopqrstuvwxyz"),
    (r"", "+/-0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
]
#: Chance that a character of ordinary text is a hexadecimal digit.
TEXT_HEX = 0.4
# Matches whose places are summed up at a time, so that a text with very many of them takes time in proportion.
BLOCK = 128


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Start, kind, end and string of each match, in code points: what lies between the matches gives their places."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:long,kind:int,end:long,found:string>>")

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def located(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), none.alias("spans")), step, lambda state: state["spans"])

    def size(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("long"), lambda total, pair: total + F.length(pair["between"]) + F.length(pair["found"]))

    def all_located(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda starts, block: F.concat(starts, F.array(F.element_at(starts, -1) + size(block))))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), located))

    def in_blocks(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda first: F.slice(pairs, first, BLOCK))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    return F.when(text.rlike(pattern), _with(_with(pairs, in_blocks), all_located)).otherwise(none)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _random_looking(found: Column) -> Column:
    """The p-value of `found` being ordinary text."""
    result = _p_value(found, ENCODINGS[-1][1])
    for pattern, alphabet in reversed(ENCODINGS[:-1]):
        result = F.when(found.rlike(pattern), _p_value(found, alphabet)).otherwise(result)
    return result


def _p_value(found: Column, alphabet: str) -> Column:
    size, length = float(len(alphabet)), F.length(found).cast("double")
    squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0),
                          lambda total, c: total + F.pow(length - F.length(F.replace(found, c, F.lit(""))), F.lit(2.0)))
    uniformity = squares * size / length - length
    middle, spread = (size - 1) / 2, ((size * size - 1) / 12) ** 0.5
    places = F.transform(F.split(found, ""), lambda c: (F.instr(F.lit(alphabet), c) - 1 - middle) / spread)
    neighbours = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1),
                            lambda a, b: F.struct((a * b).alias("product"), ((a < 0) != (b < 0)).cast("double").alias("turn")))
    sums = F.aggregate(neighbours, F.struct(F.lit(0.0).alias("product"), F.lit(0.0).alias("turns")),
                       lambda total, x: F.struct((total["product"] + x["product"]).alias("product"), (total["turns"] + x["turn"]).alias("turns")))
    correlation = F.pow(sums["product"], F.lit(2.0)) / (length - 1)
    runs = F.pow(sums["turns"] - (length - 1) / 2, F.lit(2.0)) / ((length - 1) / 4)
    distance = uniformity + correlation + runs
    # Under ordinary text the distance is about non-central chi-squared; its excess grows with the length.
    excess = length * (size * TEXT_COINCIDENCE - 1 if size * TEXT_COINCIDENCE > 1.5 else 0.6)
    z = (distance - (size + 1) - excess) / F.sqrt(2 * (size + 1) + 4 * excess)
    if size > 16:
        return _normal_tail(z)
    # Padded numbers and repeated digits are hexadecimal too: the alphabet tells something of even strings only.
    return F.when(z < 0, _normal_tail(z) * F.pow(F.lit(TEXT_HEX), length)).otherwise(_normal_tail(z))


def _normal_tail(z: Column) -> Column:
    """The normal distribution function, by a logistic approximation that is exact enough for ranking."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * F.pow(z, F.lit(3.0)))))


def _names(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _discovery_limit(candidates: DataFrame, rate: float) -> float:
    """The largest p-value that keeps the expected share of ordinary strings under `rate`; counted in 1000 steps."""
    level = F.least(F.floor(-F.log10(F.greatest(F.col("p"), F.lit(1e-10))) * 100), F.lit(1000))
    counts = sorted(candidates.groupBy(level.alias("level")).count().collect(), reverse=True)
    total, passed, limit = sum(count for _, count in counts), 0, 0.0
    for step, count in counts:
        passed += count
        largest = 10 ** (-step / 100)
        if largest <= rate * passed / total:
            limit = largest
    return limit


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """One row per document: its secrets as an array of (start, kind, end, found, p), ends exclusive, in code points.

    docs needs doc_id and text; a null text is empty. Kinds 0 to 2 are matches of a known form: a value of 8
    characters or more assigned to a telling name, an access key, a long hexadecimal run. Kind 3 are other strings
    that pass for random, outside of the former.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(F.filter(_matches(text, KEY_AND_VALUE, 0), lambda s: F.length(F.regexp_extract(s["found"], KEY_AND_VALUE, 2)) >= LEAST_VALUE),
                     _matches(text, ACCESS_KEY, 1), _matches(text, HEX_RUN, 2))
    scanned = docs.select("doc_id", known.alias("known"), _matches(text, CANDIDATE, 3).alias("others"))
    others = F.filter("others", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    judged = stored(scanned.select("doc_id", "known", F.transform(others, lambda s: s.withField("p", _random_looking(s["found"]))).alias("others")))
    limit = _discovery_limit(judged.select(F.explode("others.p").alias("p")), rate)
    found = F.concat(F.transform("known", lambda s: s.withField("p", F.lit(None).cast("double"))), F.filter("others", lambda s: s["p"] <= limit))
    return judged.select("doc_id", F.array_sort(found).alias("secrets"))


def secret_report(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Counts of each known form, a digest of their spans, and all spans as text (kind:start:end)."""
    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return find_secrets(docs, rate).select("doc_id", count(0), count(1), count(2), F.sha2(_names(known), 256).alias("base_sha256"),
                                           _names(F.col("secrets")).alias("spans"), count(3))
