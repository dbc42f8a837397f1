"""Billing: one-to-one class credits, group-class fees and who pays for a room.

``billing_accounts`` holds three kinds of rows. SUPPORT_CREDITS is a parent's
prepaid count of one-to-one classes, GENERAL_FEE a (parent, student) group
fee paid up to a date, and TEACHER_RATE a teacher's hourly rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions.jsonfields import json_id, json_integer
from classbook.functions.ranking import split_rank
from classbook.operators.access import parent_children
from classbook.sources import requests as R
from classbook.sources.tables import Tables

OPENING_CREDITS = 2
GROUP_FEE_AMOUNT = 120
FEE_GRACE_DAYS = 2


def support_accounts(t: Tables) -> DataFrame:
    """(parent_id, account_id, credits): one SUPPORT_CREDITS account per parent, the lowest account id if repeated."""
    return (t.billing_accounts.filter(F.col("kind") == "SUPPORT_CREDITS")
            .groupBy(F.col("holder_id").alias("parent_id"))
            .agg(F.min_by(F.struct("account_id", "credits"), "account_id").alias("a"))
            .select("parent_id", "a.account_id", "a.credits"))


def linking_parents(t: Tables) -> DataFrame:
    """Parents with at least one parent link."""
    return t.parent_links.select("parent_id").distinct()


def support_balance(t: Tables) -> DataFrame:
    """Credits visible to each linked parent with an account and to each of their children.

    A child sees the account of their lowest-id linked parent that has one. A
    user who is both a parent and a child keeps the parent row.
    """
    accounts = support_accounts(t).join(linking_parents(t), "parent_id", "left_semi")
    parent_rows = accounts.select(F.col("parent_id").alias("viewer_id"), "parent_id", "credits")
    child_rows = (parent_children(t).join(accounts, "parent_id")
                  .groupBy(F.col("student_id").alias("viewer_id"))
                  .agg(F.min_by(F.struct("parent_id", "credits"), "parent_id").alias("p"))
                  .select("viewer_id", "p.parent_id", "p.credits")
                  .join(parent_rows.select("viewer_id"), "viewer_id", "left_anti"))
    return parent_rows.unionByName(child_rows)


def fee_status(t: Tables, as_of: dt.date) -> DataFrame:
    """GENERAL_FEE accounts paid up on ``as_of``, once for the paying parent and once for the student."""
    paid = t.billing_accounts.filter((F.col("kind") == "GENERAL_FEE") & (F.col("paid_till") >= F.lit(as_of)))
    return (paid.select(F.explode(F.array_distinct(F.array("holder_id", "student_id"))).alias("viewer_id"),
                        "account_id", "student_id", "paid_till", "amount")
            .filter(F.col("viewer_id").isNotNull()))


def support_families(t: Tables) -> DataFrame:
    """User ids whose family has a SUPPORT room: linked parents owning one, and all their children."""
    owners = (t.classrooms.filter((F.col("class_type") == "SUPPORT") & F.col("parent_id").isNotNull())
              .select("parent_id").distinct().join(linking_parents(t), "parent_id", "left_semi"))
    children = parent_children(t).join(owners, "parent_id", "left_semi").select(F.col("student_id").alias("user_id"))
    return owners.select(F.col("parent_id").alias("user_id")).unionByName(children).distinct()


def has_support_class(t: Tables) -> DataFrame:
    """Per user: whether their family has a one-to-one room (the owning linked parent and all their children)."""
    flagged = support_families(t).withColumn("flag", F.lit(True))
    return (t.users.select("user_id").join(flagged, "user_id", "left")
            .select("user_id", F.coalesce("flag", F.lit(False)).alias("flag")))


def has_support_account(t: Tables) -> DataFrame:
    """Students: a linked parent holds a credit account. Parents: they are linked and hold one. Others: null."""
    holders = support_accounts(t).select("parent_id")
    students_flag = (parent_children(t).join(holders, "parent_id", "left_semi")
                     .select(F.col("student_id").alias("user_id")).distinct().withColumn("s_flag", F.lit(True)))
    parents_flag = (holders.join(linking_parents(t), "parent_id", "left_semi")
                    .select(F.col("parent_id").alias("user_id")).withColumn("p_flag", F.lit(True)))
    return (t.users.select("user_id", "role")
            .join(students_flag, "user_id", "left").join(parents_flag, "user_id", "left")
            .select("user_id", "role",
                    F.when(F.col("role") == "STUDENT", F.coalesce("s_flag", F.lit(False)))
                    .when(F.col("role") == "PARENT", F.coalesce("p_flag", F.lit(False))).alias("flag")))


def classroom_payer(t: Tables) -> DataFrame:
    """Per room: whether it is one-to-one (SUPPORT) and the parent charged for its bookings (0 for group rooms)."""
    is_support = F.coalesce(F.col("class_type") == "SUPPORT", F.lit(False))
    return t.classrooms.select("classroom_id", is_support.alias("is_support"),
                               F.when(is_support, F.col("parent_id")).otherwise(F.lit(0).cast("bigint"))
                               .alias("payer_id"))


def open_support_accounts(t: Tables) -> DataFrame:
    """Parents named in one-to-one student sign-ups: open a two-credit account unless one exists."""
    reqs = R.parsed_requests(t.api_requests, [R.SUPPORT_STUDENT]).filter("is_object")
    parents = t.users.filter(F.col("role") == "PARENT").select(F.col("user_id").alias("parent_id"))
    named = (reqs.select(json_id(F.col("v"), "parentID").alias("parent_id"))
             .join(parents, "parent_id", "left_semi").distinct())
    return (named.join(support_accounts(t), "parent_id", "left")
            .select("parent_id", F.col("account_id").isNull().alias("opened"),
                    F.when(F.col("account_id").isNull(), OPENING_CREDITS).otherwise(F.col("credits")).alias("credits")))


def general_students(t: Tables) -> DataFrame:
    """STUDENT users enrolled in at least one GENERAL classroom."""
    general_rooms = t.classrooms.filter(F.col("class_type") == "GENERAL").select("classroom_id")
    students = t.users.filter(F.col("role") == "STUDENT").select(F.col("user_id").alias("student_id"))
    return (t.enrollments.join(general_rooms, "classroom_id", "left_semi").select("student_id").distinct()
            .join(students, "student_id", "left_semi"))


def open_fee_accounts(t: Tables, as_of: dt.date) -> DataFrame:
    """Linked PARENT-STUDENT pairs, the student in a group room, that lack a GENERAL_FEE account."""
    parents = t.users.filter(F.col("role") == "PARENT").select(F.col("user_id").alias("parent_id"))
    fees = (t.billing_accounts.filter(F.col("kind") == "GENERAL_FEE")
            .select(F.col("holder_id").alias("parent_id"), "student_id"))
    return (parent_children(t).join(parents, "parent_id", "left_semi")
            .join(general_students(t), "student_id", "left_semi")
            .join(fees, ["parent_id", "student_id"], "left_anti")
            .select("parent_id", "student_id", F.date_add(F.lit(as_of), FEE_GRACE_DAYS).alias("paid_till"),
                    F.lit(GROUP_FEE_AMOUNT).alias("amount")))


def unpaid_general_students(t: Tables, as_of: dt.date) -> DataFrame:
    """Group-class students whose latest fee is paid only to before ``as_of``, or who have none."""
    latest = (t.billing_accounts.filter((F.col("kind") == "GENERAL_FEE") & F.col("student_id").isNotNull())
              .groupBy("student_id").agg(F.max("paid_till").alias("paid_till")))
    return (general_students(t).join(latest, "student_id", "left")
            .filter(F.col("paid_till").isNull() | (F.col("paid_till") < F.lit(as_of)))
            .select("student_id", "paid_till", F.datediff(F.lit(as_of), F.col("paid_till")).alias("days_overdue")))


def support_bookings(t: Tables) -> DataFrame:
    """(request_id, parent_id): booking requests naming a SUPPORT room with a parent."""
    reqs = R.parsed_requests(t.api_requests, [R.BOOKING_WEEKLY, R.BOOKING_DATED]).filter("is_object")
    rooms = (t.classrooms.filter((F.col("class_type") == "SUPPORT") & F.col("parent_id").isNotNull())
             .select("classroom_id", "parent_id"))
    return (reqs.select("request_id", json_id(F.col("v"), "classroom").alias("classroom_id"))
            .join(rooms, "classroom_id").select("request_id", "parent_id"))


def charge_in_order(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Charge one credit per booking in request order per parent while the balance lasts.

    ``bookings`` has (request_id, parent_id); ``accounts`` (parent_id, credits).
    Returns (request_id, parent_id, charged, balance_after). The n-th booking
    of a parent is charged exactly when n <= credits, so the balance never goes
    below zero; the rank is computed in request-id ranges to keep a busy
    parent's bookings spread over tasks.
    """
    ranked = split_rank(bookings, ["parent_id"], "request_id", "n")
    return (ranked.join(accounts.select("parent_id", "credits"), "parent_id", "left")
            .select("request_id", "parent_id",
                    F.coalesce(F.col("n") <= F.col("credits"), F.lit(False)).alias("charged"),
                    (F.col("credits") - F.least(F.col("n"), F.greatest(F.col("credits"), F.lit(0))))
                    .cast("int").alias("balance_after")))


def debit_credits(t: Tables) -> DataFrame:
    """Per one-to-one booking request: charged or refused for lack of credit, and the balance after it."""
    return charge_in_order(support_bookings(t), support_accounts(t))


def remaining_balances(charges: DataFrame, accounts: DataFrame) -> DataFrame:
    """(parent_id, credits): each account's balance after the charged bookings."""
    used = charges.filter("charged").groupBy("parent_id").agg(F.count("*").alias("used"))
    return (accounts.join(used, "parent_id", "left")
            .select("parent_id", "account_id", (F.col("credits") - F.coalesce("used", F.lit(0))).alias("credits")))


def top_up_credits(t: Tables) -> DataFrame:
    """Add purchased credits to parents' accounts; parents without an account are refused.

    An account without a balance starts from 0. A number of classes beyond 32 bits is malformed.
    """
    reqs = R.parsed_requests(t.api_requests, [R.TOPUP])
    parsed = reqs.select("request_id",
                         F.when(F.col("is_object"), json_integer(F.col("v"), "Parentid")).alias("parent_id"),
                         F.when(F.col("is_object"), json_integer(F.col("v"), "classesAdded").try_cast("int")).alias("added"))
    accounts = support_accounts(t)
    decided = (parsed.join(accounts.select("parent_id", "account_id", "credits"), "parent_id", "left")
               .withColumn("reason", F.when(F.col("parent_id").isNull() | F.col("added").isNull(), F.lit("malformed"))
                           .when(F.col("account_id").isNull(), F.lit("no_account"))))
    totals = (decided.filter(F.col("reason").isNull()).groupBy("parent_id")
              .agg(F.sum("added").alias("total_added")))
    return (decided.join(totals, "parent_id", "left")
            .select("request_id", "parent_id", F.col("reason").isNull().alias("accepted"), "reason",
                    F.when(F.col("reason").isNull(), F.coalesce("credits", F.lit(0)) + F.col("total_added"))
                    .try_cast("int").alias("new_balance")))
