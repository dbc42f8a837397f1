"""Users as others see them: names, roles, countries, login profile and request permissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions.catalog import countries_frame
from classbook.functions.jsonfields import json_id, json_string
from classbook.operators.billing import support_families
from classbook.operators.rosters import full_name
from classbook.sources import requests as R
from classbook.sources.tables import Tables

# White space stripped from both ends of a stored country before the catalog lookup.
EDGE_SPACE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"

ANYONE = "anyone"
# Roles allowed on each route, as the service's routes enforce them. Every other
# /portal/ route is open to any known user; anything else is denied.
ROUTE_POLICY = {
    R.PARENT_SIGNUP: ANYONE,
    R.SUPPORT_STUDENT: ("ADMIN", "MANAGER", "PARENT"),
    R.GENERAL_STUDENT: ("ADMIN", "MANAGER", "PARENT"),
    R.CLASSROOM: ("ADMIN", "MANAGER"),
    R.TEACHER_SIGNUP: ("ADMIN",),
    R.MANAGER_SIGNUP: ("ADMIN",),
    R.ADMIN_SIGNUP: ("ADMIN",),
    R.TOPUP: ("ADMIN",),
}


# The stricter permission matrix the service also defines (unused by its routes), available as an
# alternative policy: roles per route, plus PARENT for one-to-one (SUPPORT) rooms only on the routes
# listed in SUPPORT_ONLY_PARENT. Join and cancel are open to every role.
MATRIX_POLICY = {
    R.PARENT_SIGNUP: ("ADMIN",),
    R.SUPPORT_STUDENT: ("ADMIN", "PARENT"),
    R.GENERAL_STUDENT: ("ADMIN", "PARENT"),
    R.CLASSROOM: ("ADMIN",),
    R.TEACHER_SIGNUP: ("ADMIN",),
    R.MANAGER_SIGNUP: ("ADMIN",),
    R.ADMIN_SIGNUP: ("ADMIN",),
    R.BOOKING_WEEKLY: ("ADMIN", "MANAGER"),
    R.BOOKING_DATED: ("ADMIN", "MANAGER"),
    R.TOPUP: ("ADMIN",),
}
SUPPORT_ONLY_PARENT = (R.CLASSROOM, R.BOOKING_WEEKLY, R.BOOKING_DATED)


def catalog_lookup(t: Tables) -> DataFrame:
    """Each user's stored country with its catalog index (0-11), null when the catalog lacks it."""
    code = F.upper(F.regexp_replace(F.col("country"), EDGE_SPACE, ""))
    spark = t.users.sparkSession
    return (t.users.select("user_id", "country", code.alias("country_code"))
            .join(countries_frame(spark), "country_code", "left")
            .select("user_id", "country", "country_index"))


def username_availability(t: Tables) -> DataFrame:
    """Each username proposed in sign-up requests, as given, and whether no user holds it ignoring case."""
    reqs = R.parsed_requests(t.api_requests, route_prefix=R.USER_PREFIX).filter("is_object")
    proposed = (reqs.select(json_string(F.col("v"), "username").alias("username"))
                .filter(F.col("username").isNotNull() & (F.col("username") != "")).distinct())
    taken = t.users.select(F.lower("username").alias("key")).distinct().withColumn("taken", F.lit(True))
    return (proposed.withColumn("key", F.lower("username")).join(taken, "key", "left")
            .select("username", F.col("taken").isNull().alias("available")))


def fees_paid(t: Tables, as_of: dt.date) -> DataFrame:
    """(student_id, paid): whether the latest group fee paid_till of the student reaches ``as_of``."""
    return (t.billing_accounts.filter((F.col("kind") == "GENERAL_FEE") & F.col("student_id").isNotNull())
            .groupBy("student_id").agg((F.max("paid_till") >= F.lit(as_of)).alias("paid")))


def account_profile(t: Tables, as_of: dt.date) -> DataFrame:
    """The data part of login per user: role, one-to-one family flag, and for students whether fees are paid."""
    flagged = support_families(t).withColumn("has_support_class", F.lit(True))
    paid = fees_paid(t, as_of).withColumnRenamed("student_id", "user_id")
    return (t.users.select("user_id", "role").join(flagged, "user_id", "left").join(paid, "user_id", "left")
            .select("user_id", "role", F.coalesce("has_support_class", F.lit(False)).alias("has_support_class"),
                    F.when(F.col("role") == "STUDENT", F.coalesce("paid", F.lit(False))).alias("fees_paid")))


def user_directory(t: Tables) -> DataFrame:
    """Display name and role of every user id referenced by links, enrollments, joins and cancellations."""
    ids = (t.parent_links.select(F.col("parent_id").alias("user_id"))
           .unionByName(t.parent_links.select(F.col("student_id").alias("user_id")))
           .unionByName(t.enrollments.select(F.col("student_id").alias("user_id")))
           .unionByName(t.class_joins.select("user_id"))
           .unionByName(t.cancellations.select("user_id"))
           .filter(F.col("user_id").isNotNull()).distinct())
    names = t.users.select("user_id", full_name().alias("full_name"), "role")
    return (ids.join(names, "user_id", "left")
            .select("user_id", F.coalesce("full_name", F.lit("")).alias("full_name"),
                    F.coalesce("role", F.lit("")).alias("role")))


def route_allowed(route: F.Column, role: F.Column, policy: dict = ROUTE_POLICY,
                  support_room: F.Column | None = None) -> F.Column:
    """Whether a request on ``route`` by a user of ``role`` (null for unknown) passes ``policy``.

    With ``support_room`` (true when the request concerns a one-to-one room),
    a PARENT also passes on the routes in ``SUPPORT_ONLY_PARENT``.
    """
    rule = F.lit(False)
    for path, allowed in reversed(list(policy.items())):
        verdict = F.lit(True) if allowed == ANYONE else F.coalesce(role.isin(list(allowed)), F.lit(False))
        if support_room is not None and path in SUPPORT_ONLY_PARENT:
            verdict = verdict | (F.coalesce(role == "PARENT", F.lit(False)) & F.coalesce(support_room, F.lit(False)))
        rule = F.when(route == path, verdict).otherwise(rule)
    portal_default = F.when(route.startswith("/portal/"), role.isNotNull()).otherwise(F.lit(False))
    exact = F.lit(False)
    for path in policy:
        exact = exact | (route == path)
    return F.when(exact, rule).otherwise(portal_default)


def authorize_requests(t: Tables, policy: str = "routes") -> DataFrame:
    """Each logged request marked allowed or denied.

    ``policy="routes"`` applies the roles the service's routes enforce;
    ``policy="matrix"`` applies the stricter permission matrix, where a parent
    may create a classroom or book a class only for a one-to-one room (the
    classroom type named in the body, or the type of the room being booked).
    """
    roles = t.users.select(F.col("user_id").alias("actor_id"), F.col("role").alias("actor_role"))
    if policy == "routes":
        reqs = R.distinct_requests(t.api_requests).select("request_id", "route", "actor_id")
        return (reqs.join(roles, "actor_id", "left")
                .select("request_id", "route", "actor_role",
                        route_allowed(F.col("route"), F.col("actor_role")).alias("allowed")))
    if policy != "matrix":
        raise ValueError(f"unknown policy {policy!r}")
    reqs = R.parsed_requests(t.api_requests)
    v = F.col("v")
    rooms = t.classrooms.select(F.col("classroom_id").alias("booked_room"),
                                (F.col("class_type") == "SUPPORT").alias("booked_support"))
    df = (reqs.select("request_id", "route", "actor_id",
                      (F.upper(json_string(v, "classtype")) == "SUPPORT").alias("new_support"),
                      json_id(v, "classroom").alias("booked_room"))
          .join(rooms, "booked_room", "left").join(roles, "actor_id", "left"))
    support = F.when(F.col("route") == R.CLASSROOM, F.col("new_support")).otherwise(F.col("booked_support"))
    return df.select("request_id", "route", "actor_role",
                     route_allowed(F.col("route"), F.col("actor_role"), MATRIX_POLICY, support).alias("allowed"))
