"""Equal texts against a plain grouping of whole texts."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from classbook.llm.exact_copies import drop_copies, find_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    found = Counter()
    for text, ids in groups.items():
        keep, sha = max((i for i in ids if i is not None), default=None), hashlib.sha256(text.encode()).hexdigest()
        stays = ids.index(keep)
        for n, doc_id in enumerate(ids):
            found[doc_id, keep, len(ids), n == stays, sha] += 1
    return found


@pytest.mark.parametrize("table_bytes", [128 << 20, 2000])
def test_groups_are_those_of_whole_texts(spark, odd_documents, table_bytes):
    random.seed(1)
    texts = ["", None, "É", "é", "a", "A", "aB\n", "ab\n", "ab", "K", "K", *("x" * random.randint(1, 300) for _ in range(40))]
    rows = [(i, random.choice(texts)) for i in range(600)] + [(None, "a"), (None, "only nulls"), (None, "only nulls"), (5, "twice"), (5, "TWICE")]
    rows += [(r.doc_id, r.text) for r in odd_documents.collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert Counter(map(tuple, find_copies(docs, table_bytes).collect())) == expected(rows)


def test_copies_go_and_columns_stay(spark, odd_documents):
    kept = drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [2, 3, 5, 6, 6, 7]
    assert kept.where("doc_id is null").count() == 1
    assert drop_copies(odd_documents.limit(0)).count() == find_copies(odd_documents.limit(0)).count() == 0
