"""Teacher availability: working hours, the hours still free, and the booking page's subject tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions.catalog import sentence_case, subjects_frame
from classbook.sources.tables import Tables


def teacher_hours(t: Tables, teachers: DataFrame | None = None) -> DataFrame:
    """Weekly working hours, of all teachers or of those in ``teachers`` (a ``teacher_id`` column)."""
    hours = t.working_hours.select("teacher_id", "day", "time_s")
    if teachers is not None:
        hours = hours.join(teachers.select("teacher_id"), "teacher_id", "left_semi")
    return hours


def free_slots(t: Tables) -> DataFrame:
    """Working hours not blocked by a slot of the same teacher on that weekday and time.

    A weekly slot blocks its day; a one-off slot blocks the weekday of its date
    on every week. Inactive slots block too.
    """
    blockers = (t.timetable.select("teacher_id", F.coalesce(F.col("day"), F.weekday("date")).alias("day"), "time_s")
                .distinct())
    return teacher_hours(t).join(blockers, ["teacher_id", "day", "time_s"], "left_anti")


def subject_teachers(t: Tables) -> DataFrame:
    """Every teacher-subject row of a known user, with the teacher's account details; repeats are kept."""
    users = t.users.select(F.col("user_id").alias("teacher_id"), "username", "first_name", "last_name")
    return (t.teacher_subjects.join(users, "teacher_id")
            .select("teacher_id", "subject", "manager_id", "username", "first_name", "last_name"))


def subject_availability(t: Tables) -> DataFrame:
    """Catalog subject -> teacher -> free weekly hour, one row per leaf.

    Only exact upper-case catalog names match. A teacher with no free hour keeps
    one row with null day and time; a subject without teachers has no rows.
    """
    spark = t.teacher_subjects.sparkSession
    teaching = (t.teacher_subjects.select(F.col("subject").alias("subject_code"), "teacher_id").distinct()
                .join(subjects_frame(spark), "subject_code"))
    names = t.users.select(F.col("user_id").alias("teacher_id"), F.col("username").alias("teacher_name"))
    return (teaching.join(names, "teacher_id", "left").join(free_slots(t), "teacher_id", "left")
            .select("subject_index", sentence_case(F.col("subject_code")).alias("subject"), "teacher_id",
                    "teacher_name", "day", "time_s"))
