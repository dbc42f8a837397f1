"""The school's fixed catalogs as small, joinable frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Subjects taught, in catalog order 0-15, stored upper case.
SUBJECTS = (
    "MATHEMATICS", "ENGLISH", "BIOLOGY", "CHEMISTRY", "PHYSICS", "HISTORY", "GEOGRAPHY", "ECONOMICS",
    "COMPUTER SCIENCE", "PHYSICAL EDUCATION", "LITERATURE", "PSYCHOLOGY", "BUSINESS STUDIES",
    "ENVIRONMENTAL SCIENCE", "HEALTH EDUCATION", "PHILOSOPHY",
)

# Country codes accepted at sign-up, in catalog order 0-11.
COUNTRIES = ("US", "IN", "GB", "CA", "AU", "IE", "NZ", "PK", "SG", "MY", "BB", "KN")


def catalog_frame(spark: SparkSession, values: tuple[str, ...], value_col: str, index_col: str) -> DataFrame:
    """A (value, index) frame of a fixed catalog; its size is the catalog's, so it is safe to broadcast.

    The rows are literals expanded JVM-side, so no Python worker is started to produce them.
    """
    rows = F.array(*[F.struct(F.lit(value).alias(value_col), F.lit(index).alias(index_col))
                     for index, value in enumerate(values)])
    return F.broadcast(spark.range(1).select(F.inline(rows)))


def subjects_frame(spark: SparkSession) -> DataFrame:
    return catalog_frame(spark, SUBJECTS, "subject_code", "subject_index")


def countries_frame(spark: SparkSession) -> DataFrame:
    return catalog_frame(spark, COUNTRIES, "country_code", "country_index")


def sentence_case(text):
    """First letter upper case, the rest lower case (``Computer science``), unlike ``initcap``."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))
