"""Documents with equal texts, found by hashing them into buckets that fit in memory.

Texts are dealt to buckets by a hash, each bucket in files of Spark's shuffle. A task goes through one bucket with a
table of texts. What no longer fits is written out and dealt again by another hash, until nothing is left over. Texts
are equal when all their bytes are, A-Z counting as a-z; a hash alone never decides.

A text that a third of all documents share doesn't fill a bucket: before the shuffle, each task merges the copies
among its own documents, so that a bucket gets the text once a task and not once a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from classbook.llm.storage import stored
from classbook.llm.text import chunks

#: Bytes of texts that a task compares at once: when merging its own documents, and in the table of a bucket.
MERGE_BYTES, TABLE_BYTES = 16 << 20, 128 << 20
#: What a text takes in a table besides its bytes.
ENTRY_BYTES = 200


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text among some neighbouring rows, with the ids of all its documents."""
    for batch in chunks(batches, "text", MERGE_BYTES):
        texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
        members: dict[bytes, list] = {}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
            members.setdefault(text.lower(), []).append(doc_id)  # of bytes, lower() changes A-Z only
        for part in _slices(list(members)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.binary()), pa.array([members[text] for text in part], pa.list_(batch.column("doc_id").type)),
                 pa.array([hashlib.sha256(text).hexdigest() for text in part])], names=["text", "doc_ids", "text_sha256"])


def _slices(texts: list[bytes], most: int = 1 << 30) -> Iterator[list[bytes]]:
    """The texts in lists of less than so many bytes, unless one text is longer."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _name_texts(table_bytes: int):
    """Numbers the rows of a bucket, and its different texts. Rows whose text found no room keep it instead."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A dict is a table with open addressing: it compares whole texts wherever hashes agree.
        numbers: dict[bytes, int] = {}
        room, row = table_bytes, TaskContext.get().partitionId() << 32
        first = row
        for batch in batches:
            found, left = [], []
            for text in batch.column("text").to_pylist():
                number = numbers.get(text)
                if number is None and (room > 0 or not numbers):
                    number = numbers[text] = first + len(numbers)
                    room -= len(text) + ENTRY_BYTES
                found.append(number)
                left.append(text if number is None else None)
            rows = pa.array(range(row, row := row + len(found)), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), batch.column("doc_ids"), batch.column("text_sha256"), rows, pa.array(found, pa.int64())],
                                             names=["text", "doc_ids", "text_sha256", "row", "number"])
    return name


def find_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: its group of equal texts, and whether it is the one that stays.

    docs needs doc_id and text; other columns are ignored. Returns doc_id, keep_id (the largest doc_id of the group,
    which stays), group_size, kept and text_sha256 (of the text with A-Z lower-cased). A null text counts as empty.
    Of rows that also share the largest id, one stays; a null id is smaller than any other. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"text binary, doc_ids array<{kind}>, text_sha256 string"
    left = docs.select("doc_id", "text").mapInArrow(_merge_copies, columns)
    named, level = None, 0
    while True:
        bucket = F.xxhash64("text", F.lit(level))
        dealt = left.repartition(bucket) if not level else left.repartition(2 * left_bytes // table_bytes + 1, bucket)
        level_rows = stored(dealt.mapInArrow(_name_texts(table_bytes), f"{columns}, row long, number long").withColumn("level", F.lit(level)))
        done = level_rows.where("number is not null").drop("text")
        named = done if named is None else named.unionAll(done)
        left = level_rows.where("number is null").select("text", "doc_ids", "text_sha256")
        left_bytes = left.agg(F.sum(F.octet_length("text") + ENTRY_BYTES)).first()[0]
        if not left_bytes:
            break
        level += 1
    return _report(named)


def _report(named: DataFrame) -> DataFrame:
    """Spreads each group's largest id and size over its documents."""
    top = F.array_max("doc_ids")
    groups = named.groupBy("level", "number").agg(F.max(F.struct(top.alias("top"), "row")).alias("best"), F.sum(F.size("doc_ids")).alias("group_size"))
    # Several rows may hold the largest id, even more than once: its first place in the last of them stays.
    place = F.when(F.col("row") == F.col("best.row"), F.coalesce(F.array_position("doc_ids", top), F.lit(1)) - 1)
    joined = named.join(groups, ["level", "number"]).withColumn("place", place)
    return (joined.select("best", "group_size", "text_sha256", "place", F.posexplode("doc_ids").alias("nth", "doc_id"))
            .select("doc_id", F.col("best.top").alias("keep_id"), "group_size",
                    F.coalesce(F.col("nth") == F.col("place"), F.lit(False)).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents, with all their columns, without the copies that find_copies doesn't keep."""
    kept = find_copies(docs, table_bytes).where("kept").select("doc_id", "text_sha256")
    text = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.struct("*").alias("record"), F.col("doc_id").alias("id"), F.sha2(text, 256).alias("sha"))
    same = rows["id"].eqNullSafe(kept["doc_id"]) & (rows["sha"] == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "sha"]).select("record.*")
