"""The draw towards a target against a plain version, text by text."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from classbook.llm.target_sampling import draw_like_target, features, sample_like_target

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_features(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % buckets for run in runs]


def expected(rows, target, percent, least_words, longest, buckets, seed):
    found = {i: plain_features(text, longest, buckets) for i, text in rows}
    everywhere, wanted = Counter(b for _, bs in found.values() for b in bs), Counter(b for text in target for b in plain_features(text, longest, buckets)[1])
    s, t = sum(everywhere.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((everywhere[b] + 1) * (t + buckets)))) for b in range(buckets)]
    out = {}
    for i, (_, bs) in found.items():
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((i for i in found if found[i][0] >= least_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(eligible[:percent * len(eligible) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_plain_version(spark, longest):
    random.seed(2)
    vocabulary = [random.choice(["wé", "X", "q7", "中"]) + str(random.randint(0, 60)) for _ in range(200)]
    rows = [(i, random.choice([" ", ", ", "\n", "\x00", "_"]).join(random.choices(vocabulary, k=random.randint(0, 60)))) for i in range(900)]
    rows += [(900, None), (901, ""), (902, "...")]
    target = [" ".join(random.choices(vocabulary[:40], k=30)) for _ in range(20)] + [None]
    got = sample_like_target(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                             percent=30, least_words=20, longest=longest, buckets=500, seed=7).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == expected(rows, target, 30, 20, longest, 500, 7)


def test_runs_of_words_stay_within_their_text():
    words, owner, found = features([b"a b", b"", b"c", b"D e f"], longest=2, buckets=1 << 32)
    assert words.tolist() == [2, 0, 1, 3]
    got = Counter(zip(owner.tolist(), found.tolist()))
    assert got == Counter((i, crc32(run)) for i, run in [(0, b"a"), (0, b"b"), (0, b"a b"), (2, b"c"), (3, b"d"), (3, b"e"), (3, b"f"), (3, b"d e"), (3, b"e f")])


def test_odd_rows_and_empty_tables(odd_documents):
    got = sample_like_target(odd_documents, odd_documents.limit(0), percent=100, least_words=1)
    assert got.count() == odd_documents.count() and got.where("rank is not null").count() == 7
    drawn = draw_like_target(odd_documents, odd_documents.select("text"), percent=50, least_words=3)
    assert drawn.columns == odd_documents.columns and drawn.count() >= 1
    assert sample_like_target(odd_documents.limit(0), odd_documents).count() == 0
