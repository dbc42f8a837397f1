"""Who may see what: visibility edges shared by the read operators.

An edge is a small two-column frame ``(viewer_id, key)``. Each operator unions
the edges its visibility rule lists and joins them to a viewer-free base
result, so the base is computed once for all users instead of once per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.sources.tables import Tables


def users_with_role(t: Tables, *roles: str) -> DataFrame:
    return t.users.filter(F.col("role").isin(list(roles))).select("user_id")


def student_members(t: Tables) -> DataFrame:
    """(classroom_id, student_id) for enrolled members whose user role is STUDENT."""
    students = users_with_role(t, "STUDENT").withColumnRenamed("user_id", "student_id")
    return t.enrollments.select("classroom_id", "student_id").join(students, "student_id", "left_semi").distinct()


def linked_students(t: Tables) -> DataFrame:
    """Students that appear in at least one parent link."""
    return t.parent_links.select("student_id").distinct()


def parent_children(t: Tables) -> DataFrame:
    """Distinct (parent_id, student_id) links."""
    return t.parent_links.select("parent_id", "student_id").distinct()


def rooms_with_linked_student(t: Tables) -> DataFrame:
    """Classrooms with at least one enrolled member who has a parent link."""
    return (t.enrollments.select("classroom_id", "student_id")
            .join(linked_students(t), "student_id", "left_semi").select("classroom_id").distinct())


def child_rooms(t: Tables) -> DataFrame:
    """(parent_id, classroom_id): rooms where one of the parent's linked children is enrolled."""
    return (parent_children(t).join(t.enrollments.select("classroom_id", "student_id"), "student_id")
            .select("parent_id", "classroom_id").distinct())


def owned_rooms(t: Tables) -> DataFrame:
    """(parent_id, classroom_id): rooms whose stored parent is the parent (0 and null never own)."""
    return (t.classrooms.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != 0))
            .select("parent_id", "classroom_id"))


def managed_rooms(t: Tables) -> DataFrame:
    """(manager_id, classroom_id) from the classroom's manager column, without a role check."""
    return t.classrooms.filter(F.col("manager_id").isNotNull()).select("manager_id", "classroom_id")


def first_admin(t: Tables) -> DataFrame:
    """(user_id): the admin with the lowest id; one row, null without admins."""
    return users_with_role(t, "ADMIN").agg(F.min("user_id").alias("user_id"))


def listed_admins(t: Tables, admins: DataFrame | None = None) -> DataFrame:
    """(viewer_id): the admins to list, by default all."""
    admins = users_with_role(t, "ADMIN") if admins is None else admins.filter(F.col("user_id").isNotNull())
    return admins.select(F.col("user_id").alias("viewer_id"))


def attach_all_viewers(base: DataFrame, viewers: DataFrame, viewer_col: str = "viewer_id") -> DataFrame:
    """Pair every row of ``base`` with every viewer in ``viewers`` (one column ``viewer_col``).

    This is how rows are shown to users who see everything (admins); the result
    is the product by definition and far larger than both sides. So callers
    finish the base rows first, and nothing is joined, sorted or shuffled after
    this step. The base rows are dealt evenly over all tasks, and each task gets
    the viewers' ids.
    """
    tasks = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return base.repartition(tasks, *base.columns).crossJoin(F.broadcast(viewers.select(viewer_col).distinct()))
