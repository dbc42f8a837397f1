"""Declared schemas of the school tables and a typed loader.

Every table is read with its declared schema, so a file with a drifted type fails
loudly instead of being silently re-inferred, and Catalyst prunes columns and
pushes filters into the Parquet scan for each query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, B, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", L), ("username", S), ("first_name", S), ("last_name", S), ("role", S),
                     ("active", B), ("country", S)),
    "teacher_subjects": _schema(("teacher_id", L), ("subject", S), ("manager_id", L)),
    "parent_links": _schema(("parent_id", L), ("student_id", L)),
    "working_hours": _schema(("teacher_id", L), ("day", I), ("time_s", I)),
    "billing_accounts": _schema(("account_id", L), ("kind", S), ("holder_id", L), ("student_id", L), ("credits", I),
                                ("paid_till", D), ("amount", I), ("rate", T.DecimalType(10, 2)), ("last_paid", D),
                                ("updated_at", TS)),
    "classrooms": _schema(("classroom_id", L), ("name", S), ("max_students", I), ("manager_id", L),
                          ("class_type", S), ("parent_id", L)),
    "enrollments": _schema(("classroom_id", L), ("student_id", L)),
    "timetable": _schema(("slot_id", L), ("class_name", S), ("day", I), ("date", D), ("time_s", I), ("link", S),
                         ("classroom_id", L), ("teacher_id", L), ("active", B)),
    "class_sessions": _schema(("session_id", L), ("classroom_id", L), ("parent_id", L), ("teacher_id", L),
                              ("slot_id", L), ("class_date", D), ("time_s", I)),
    "cancellations": _schema(("session_id", L), ("user_id", L), ("slot_id", L), ("class_date", D), ("time_s", I),
                             ("cancelled_at", TS)),
    "class_joins": _schema(("session_id", L), ("user_id", L), ("slot_id", L), ("class_date", D), ("time_s", I),
                           ("classroom_id", L), ("score", I), ("role", S), ("joined_at", TS)),
    "api_requests": _schema(("request_id", L), ("route", S), ("actor_id", L), ("requested_at", TS), ("body", S)),
}

SCHOOL_TABLES = tuple(name for name in SCHEMAS if name != "api_requests")

ROLES = ("STUDENT", "PARENT", "TEACHER", "MANAGER", "ADMIN")
CLASS_TYPES = ("SUPPORT", "GENERAL")
ACCOUNT_KINDS = ("SUPPORT_CREDITS", "GENERAL_FEE", "TEACHER_RATE")


def table_path(base: str, name: str) -> str:
    """Path of one table under a folder; a table is a Parquet file or folder named ``<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables under one folder: ``t.users``, ``t["class_joins"]``.

    Reading is lazy and each read is cached per instance, so one plan that
    reads a table twice reuses one scan node and Spark can reuse its exchange.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where the named tables are replaced, e.g. by freshly written versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, merged)


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)
