"""Per-user statistics for the counting period: classes scheduled, classes taken, pay terms.

The counting period starts after a cutoff: one calendar month before
``as_of`` (clamped to the month's end), or for a teacher their latest pay date.
A teacher with no pay row has no cutoff and counts nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.operators.access import child_rooms, managed_rooms, parent_children
from classbook.sources.tables import Tables


def teacher_pay_terms(t: Tables) -> DataFrame:
    """Per TEACHER user: the TEACHER_RATE account with the latest last_paid (higher rate on a tie), or nulls."""
    latest = (t.billing_accounts.filter(F.col("kind") == "TEACHER_RATE")
              .groupBy(F.col("holder_id").alias("teacher_id"))
              .agg(F.max(F.struct("last_paid", "rate")).alias("best")))
    teachers = t.users.filter(F.col("role") == "TEACHER").select(F.col("user_id").alias("teacher_id"))
    return (teachers.join(latest, "teacher_id", "left")
            .select("teacher_id", F.col("best.rate").alias("rate"), F.col("best.last_paid").alias("last_paid")))


def payroll_accounts(t: Tables, as_of: dt.date) -> DataFrame:
    """``teacher_payroll`` with the account that each payment is settled on.

    The account with the latest last_paid counts, then the one with the higher rate, then the newest.
    """
    account = F.max(F.struct("last_paid", "rate", "account_id")).alias("account")
    accounts = (t.billing_accounts.filter(F.col("kind") == "TEACHER_RATE").groupBy(F.col("holder_id").alias("teacher_id")).agg(account)
                .join(t.users.filter(F.col("role") == "TEACHER").select(F.col("user_id").alias("teacher_id")), "teacher_id", "left_semi"))
    taken = (t.class_joins.filter(F.col("class_date") <= F.lit(as_of)).select(F.col("user_id").alias("teacher_id"), "session_id", "class_date")
             .join(accounts, "teacher_id")
             .filter(F.col("account.last_paid").isNull() | (F.col("class_date") > F.col("account.last_paid")))
             .groupBy("teacher_id").agg(F.countDistinct("session_id").alias("classes")))
    classes = F.coalesce("classes", F.lit(0))
    return (accounts.join(taken, "teacher_id", "left")
            .select("teacher_id", "account.account_id", "account.last_paid", "account.rate", classes.alias("classes"),
                    (classes.cast("decimal(10,0)") * F.col("account.rate")).cast("decimal(20,2)").alias("amount")))


def teacher_payroll(t: Tables, as_of: dt.date) -> DataFrame:
    """(teacher_id, last_paid, rate, classes, amount): what each teacher is owed for classes since the last payment.

    Every class that the teacher joined is paid as one hour. The amount is null where no rate is agreed.
    """
    return payroll_accounts(t, as_of).drop("account_id")


def user_cutoffs(t: Tables, as_of: dt.date) -> DataFrame:
    """(user_id, role, cutoff). Teachers without a pay row get a null cutoff and so count nothing."""
    month_back = F.add_months(F.lit(as_of), -1)
    pay = (t.billing_accounts.filter(F.col("kind") == "TEACHER_RATE")
           .groupBy(F.col("holder_id").alias("user_id")).agg(F.max("last_paid").alias("last_paid")))
    return (t.users.select("user_id", "role").join(pay, "user_id", "left")
            .select("user_id", "role",
                    F.when(F.col("role") == "TEACHER", F.col("last_paid")).otherwise(month_back).alias("cutoff")))


def _count_per_user(t: Tables, counts: DataFrame) -> DataFrame:
    """Every user with their count (0 when absent). ``counts`` has at most one row per user."""
    return (t.users.select("user_id").join(counts, "user_id", "left")
            .select("user_id", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def classes_scheduled(t: Tables, as_of: dt.date) -> DataFrame:
    """Per user, the distinct visible sessions dated after their cutoff, cancelled ones included.

    Each session belongs to one classroom, so for room-based visibility the
    count is a sum of per-room session counts over the viewer's distinct
    rooms: sessions are aggregated per room once and never fanned out to
    viewers.
    """
    cut = user_cutoffs(t, as_of)
    month_back = F.add_months(F.lit(as_of), -1)
    recent = t.class_sessions.filter(F.col("class_date") > month_back).select("session_id", "classroom_id")
    per_room = recent.groupBy("classroom_id").agg(F.countDistinct("session_id").alias("n"))

    def room_based(edges: DataFrame, role: str) -> DataFrame:
        users = cut.filter(F.col("role") == role).select("user_id")
        return (edges.join(users, "user_id", "left_semi").distinct().join(per_room, "classroom_id")
                .groupBy("user_id").agg(F.sum("n").alias("count")))

    students = room_based(t.enrollments.select(F.col("student_id").alias("user_id"), "classroom_id"), "STUDENT")
    parents = room_based(child_rooms(t).withColumnRenamed("parent_id", "user_id"), "PARENT")
    managers = room_based(managed_rooms(t).withColumnRenamed("manager_id", "user_id"), "MANAGER")
    teachers = (t.class_sessions.select("session_id", F.col("teacher_id").alias("user_id"), "class_date")
                .join(cut.filter(F.col("role") == "TEACHER"), "user_id")
                .filter(F.col("class_date") > F.col("cutoff"))
                .groupBy("user_id").agg(F.countDistinct("session_id").alias("count")))
    everything = recent.agg(F.countDistinct("session_id").alias("count")).withColumn("role", F.lit("ADMIN"))
    admins = cut.filter(F.col("role") == "ADMIN").select("user_id", "role").join(
        F.broadcast(everything), "role").select("user_id", "count")
    counts = students.unionByName(parents).unionByName(managers).unionByName(teachers).unionByName(admins)
    return _count_per_user(t, counts)


def classes_taken(t: Tables, as_of: dt.date) -> DataFrame:
    """Per user, the distinct sessions after their cutoff with a join they can see.

    Students and teachers see their own joins, parents their children's,
    managers the joins in rooms they manage, admins all.
    """
    cut = user_cutoffs(t, as_of)
    month_back = F.add_months(F.lit(as_of), -1)
    joins = t.class_joins.select("session_id", "user_id", "classroom_id", "class_date")
    own = (joins.join(cut.filter(F.col("role").isin("STUDENT", "TEACHER")), "user_id")
           .filter(F.col("class_date") > F.col("cutoff"))
           .groupBy("user_id").agg(F.countDistinct("session_id").alias("count")))
    recent = joins.filter(F.col("class_date") > month_back)
    parents = cut.filter(F.col("role") == "PARENT").select(F.col("user_id").alias("parent_id"))
    children = (recent.select(F.col("user_id").alias("student_id"), "session_id").distinct()
                .join(parent_children(t).join(parents, "parent_id", "left_semi"), "student_id")
                .groupBy(F.col("parent_id").alias("user_id")).agg(F.countDistinct("session_id").alias("count")))
    managers = cut.filter(F.col("role") == "MANAGER").select(F.col("user_id").alias("manager_id"))
    managed = (recent.select("classroom_id", "session_id").distinct()
               .join(managed_rooms(t).join(managers, "manager_id", "left_semi"), "classroom_id")
               .groupBy(F.col("manager_id").alias("user_id")).agg(F.countDistinct("session_id").alias("count")))
    everything = recent.agg(F.countDistinct("session_id").alias("count")).withColumn("role", F.lit("ADMIN"))
    admins = cut.filter(F.col("role") == "ADMIN").select("user_id", "role").join(
        F.broadcast(everything), "role").select("user_id", "count")
    counts = own.unionByName(children).unionByName(managed).unionByName(admins)
    return _count_per_user(t, counts)


def user_stats(t: Tables, as_of: dt.date) -> DataFrame:
    """Home-page statistics per user: both counts, the constant average score, and the teacher's rate."""
    scheduled = classes_scheduled(t, as_of).withColumnRenamed("count", "total_classes")
    taken = classes_taken(t, as_of).withColumnRenamed("count", "total_taken")
    pay = teacher_pay_terms(t).select(F.col("teacher_id").alias("user_id"), "rate")
    return (t.users.select("user_id", "role").join(scheduled, "user_id").join(taken, "user_id")
            .join(pay, "user_id", "left")
            .select("user_id", "total_classes", "total_taken", F.lit(0.0).alias("average_score"),
                    F.when(F.col("role") == "TEACHER", F.col("rate"))
                    .otherwise(F.lit(0).cast("decimal(10,2)")).alias("payment_value"),
                    F.lit(as_of).alias("as_of")))
