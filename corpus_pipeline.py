"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classbook.llm.line_dedup import drop_repeated_lines
from classbook.llm.mixing import mix_sources
from classbook.llm.packing import pack_documents
from classbook.llm.quality_rules import fit_quality_trees, keep_good_documents
from classbook.llm.queries import MOST_REPEATS, table
from classbook.llm.shingle_join import keep_one_of_each
from classbook.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good_documents(docs, fit_quality_trees(docs, table(spark, tables_dir, "labels")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has, short everyday lines aside."""
    return drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for; every one at least once."""
    return mix_sources(docs, most_repeats=MOST_REPEATS).select("record.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the tokenised documents with their token ids, each at its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, each on the stored result of the one before."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
