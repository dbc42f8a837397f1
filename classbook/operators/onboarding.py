"""Bulk onboarding: sign-up validation, accounts, students, teachers and classrooms.

Every writer takes the request log and returns one decision row per request:
``accepted`` and the first failing rule as ``reason``. Rules are column
expressions evaluated in order. Rules that depend on earlier requests (a
username or room name already claimed in the same batch, seats taken) use the
lowest ``request_id`` per key or a ranked count per key, never a loop over
requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.functions.clock import hms_to_seconds
from classbook.functions.ids import assign_ids, next_id
from classbook.functions.jsonfields import json_array, json_id, json_kind, json_string
from classbook.functions.ranking import split_rank
from classbook.sources import requests as R
from classbook.sources.tables import Tables

USER_FIELDS = ("username", "firstname", "lastname", "password", "country")
# Characters that count as special in a password.
SPECIAL_CHARACTERS = r"""[!@#$%^&*(),.?":{}|<>]"""
PASSWORD_MIN, PASSWORD_MAX = 8, 20
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
SUPPORT_ROOM_SUFFIX = "_SupportClass"
ROOM_NAME_FALLBACK_OVER = 25
FIRSTNAME_PREFIX = 13
ROOM_NAME_MAX = 30


def first_reason(*rules: tuple[str, Column]) -> Column:
    """The name of the first rule whose condition is true, else null. Null conditions count as false."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def user_rules(v: Column) -> list[tuple[str, Column]]:
    """Field and password rules shared by every sign-up, in order."""
    values = {f: json_string(v, f) for f in USER_FIELDS}
    empty = F.lit(False)
    for f in USER_FIELDS:
        empty = empty | values[f].isNull() | (values[f] == "")
    pw = values["password"]
    return [
        ("empty_field", empty),
        ("password_length", (F.length(pw) < PASSWORD_MIN) | (F.length(pw) > PASSWORD_MAX)),
        ("no_upper", ~pw.rlike("[A-Z]")),
        ("no_lower", ~pw.rlike("[a-z]")),
        ("no_digit", ~pw.rlike("[0-9]")),
        ("no_special", ~pw.rlike(SPECIAL_CHARACTERS)),
    ]


def _signups(t: Tables, routes) -> DataFrame:
    reqs = R.parsed_requests(t.api_requests, routes)
    return reqs.withColumn("username_given", json_string(F.col("v"), "username")) \
        .withColumn("username", F.lower("username_given"))


def _taken_names(t: Tables) -> DataFrame:
    return t.users.select(F.lower("username").alias("username")).distinct().withColumn("name_exists", F.lit(True))


def _first_claim(df: DataFrame, passing: Column, key: str) -> DataFrame:
    """Add ``first_claim``: the lowest request_id among rows passing the rules so far with the same key."""
    firsts = (df.filter(passing & F.col(key).isNotNull()).groupBy(key)
              .agg(F.min("request_id").alias("first_claim")))
    return df.join(firsts, key, "left")


def validate_users(t: Tables) -> DataFrame:
    """Every sign-up request (not classroom creation) with the first failing field or password rule."""
    reqs = (R.parsed_requests(t.api_requests, route_prefix=R.USER_PREFIX)
            .filter(F.col("route") != R.CLASSROOM))
    reason = first_reason(("malformed", ~F.col("is_object")), *user_rules(F.col("v")))
    return reqs.select("request_id", "route", reason.isNull().alias("valid"), reason.alias("reason"))


def register_users(t: Tables) -> DataFrame:
    """Parent, manager and admin sign-ups: accepted ones get a new user id; the first claim on a name wins."""
    reqs = _signups(t, R.ACCOUNT_SIGNUPS).join(_taken_names(t), "username", "left")
    v = F.col("v")
    before = first_reason(("malformed", ~F.col("is_object")), ("name_taken", F.col("name_exists")), *user_rules(v))
    reqs = _first_claim(reqs.withColumn("pre", before), F.col("pre").isNull(), "username")
    reason = F.coalesce(F.col("pre"), F.when(F.col("request_id") != F.col("first_claim"), F.lit("name_taken")))
    decided = reqs.select("request_id", F.upper(F.element_at(F.split("route", "/"), -1)).alias("role"),
                          "username", reason.alias("reason"))
    return _with_new_user_ids(t, decided)


def _with_new_user_ids(t: Tables, decided: DataFrame) -> DataFrame:
    accepted = decided.filter(F.col("reason").isNull()).select("request_id")
    ids = assign_ids(accepted, "user_id", ["request_id"], next_id(t.users, "user_id"))
    return (decided.join(ids, "request_id", "left")
            .select("request_id", "role", "username", F.col("reason").isNull().alias("accepted"), "reason",
                    "user_id"))


def _parent_check(t: Tables, df: DataFrame) -> DataFrame:
    parents = t.users.filter(F.col("role") == "PARENT").select(F.col("user_id").alias("parent_id"),
                                                               F.lit(True).alias("parent_ok"))
    return df.withColumn("parent_id", json_id(F.col("v"), "parentID")).join(parents, "parent_id", "left")


def support_room_name(v: Column) -> Column:
    """Room name of a one-to-one student: the given className, else ``<username>_SupportClass``, shortened
    to ``<first 13 of firstname>_SupportClass`` when that exceeds 25 characters."""
    given = json_string(v, "className")
    by_user = F.concat(json_string(v, "username"), F.lit(SUPPORT_ROOM_SUFFIX))
    by_first = F.concat(F.substring(json_string(v, "firstname"), 1, FIRSTNAME_PREFIX), F.lit(SUPPORT_ROOM_SUFFIX))
    return (F.when(given.isNotNull() & (given != ""), given)
            .when(F.length(by_user) <= ROOM_NAME_FALLBACK_OVER, by_user)
            .otherwise(by_first))


def onboard_support_students(t: Tables) -> DataFrame:
    """One-to-one students, all or nothing: user, parent link, private room, enrollment, credit account."""
    v = F.col("v")
    reqs = _parent_check(t, _signups(t, [R.SUPPORT_STUDENT]).join(_taken_names(t), "username", "left"))
    before = first_reason(("malformed", ~F.col("is_object")), ("name_taken", F.col("name_exists")),
                          *user_rules(v), ("bad_parent", F.col("parent_ok").isNull()))
    reqs = _first_claim(reqs.withColumn("pre", before), F.col("pre").isNull(), "username")
    reqs = (reqs.withColumn("pre", F.coalesce(F.col("pre"), F.when(F.col("request_id") != F.col("first_claim"),
                                                                   F.lit("name_taken"))))
            .withColumn("room_name", support_room_name(v))
            .withColumn("pre", F.coalesce(F.col("pre"), F.when(F.length("room_name") > ROOM_NAME_MAX,
                                                               F.lit("room_name_long"))))
            .withColumn("room_key", F.lower("room_name")).drop("first_claim"))
    rooms = t.classrooms.select(F.lower("name").alias("room_key")).distinct().withColumn("room_exists", F.lit(True))
    reqs = _first_claim(reqs.join(rooms, "room_key", "left"), F.col("pre").isNull(), "room_key")
    reason = F.coalesce(F.col("pre"), F.when(F.col("room_exists") | (F.col("request_id") != F.col("first_claim")),
                                             F.lit("room_name_taken")))
    ok = reason.isNull()
    return reqs.select("request_id", "username", ok.alias("accepted"), reason.alias("reason"),
                       F.when(ok, F.col("room_name")).alias("room_name"),
                       F.when(ok, F.col("parent_id")).alias("parent_id"))


def onboard_general_students(t: Tables) -> DataFrame:
    """Group-class students, all or nothing: user, parent link, enrollment within capacity, fee account."""
    v = F.col("v")
    reqs = _parent_check(t, _signups(t, [R.GENERAL_STUDENT]).join(_taken_names(t), "username", "left"))
    before = first_reason(("malformed", ~F.col("is_object")), ("name_taken", F.col("name_exists")),
                          *user_rules(v), ("bad_parent", F.col("parent_ok").isNull()))
    reqs = _first_claim(reqs.withColumn("pre", before), F.col("pre").isNull(), "username")
    general = (t.classrooms.filter(F.col("class_type") == "GENERAL")
               .select("classroom_id", "max_students", F.lit(True).alias("room_ok")))
    seats = t.enrollments.groupBy("classroom_id").agg(F.count("*").alias("seated"))
    reqs = (reqs.withColumn("pre", F.coalesce(F.col("pre"), F.when(F.col("request_id") != F.col("first_claim"),
                                                                   F.lit("name_taken"))))
            .withColumn("classroom_id", json_id(v, "classroom"))
            .join(general, "classroom_id", "left")
            .withColumn("pre", F.coalesce(F.col("pre"), F.when(F.col("room_ok").isNull(), F.lit("bad_classroom")))))
    contenders = split_rank(reqs.filter(F.col("pre").isNull()).select("request_id", "classroom_id"),
                            ["classroom_id"], "request_id", "seat_rank")
    reqs = (reqs.join(contenders.select("request_id", "seat_rank"), "request_id", "left")
            .join(seats, "classroom_id", "left"))
    full = F.coalesce(F.col("seated"), F.lit(0)) + F.col("seat_rank") - 1 >= F.col("max_students")
    reason = F.coalesce(F.col("pre"), F.when(full, F.lit("room_full")))
    ok = reason.isNull()
    return reqs.select("request_id", "username", "classroom_id", ok.alias("accepted"), reason.alias("reason"),
                       F.when(ok, F.date_add(F.to_date("requested_at"), 2)).alias("paid_till"))


def _day_array(v: Column, day: str) -> Column:
    return json_array(v, day)


def _element_seconds(element: Column) -> Column:
    text = F.when(json_kind(element) == "STRING", F.try_variant_get(element, "$", "string"))
    return hms_to_seconds(text)


def _hours_ok(v: Column) -> Column:
    """All seven day fields are arrays of valid, unrepeated HH:MM:SS times."""
    ok = F.lit(True)
    for day in WEEKDAYS:
        arr = _day_array(v, day)
        secs = F.transform(arr, _element_seconds)
        day_ok = (arr.isNotNull() & F.forall(secs, lambda s: s.isNotNull())
                  & (F.size(F.array_distinct(secs)) == F.size(secs)))
        ok = ok & F.coalesce(day_ok, F.lit(False))
    return ok


def _subjects(v: Column) -> Column:
    return json_array(v, "subject")


def _subjects_ok(v: Column) -> Column:
    arr = _subjects(v)
    strings = F.transform(arr, lambda e: F.when(json_kind(e) == "STRING", F.try_variant_get(e, "$", "string")))
    return (arr.isNotNull() & (F.size(arr) > 0)
            & F.forall(strings, lambda s: s.isNotNull() & (s != "")))


def onboard_teachers(t: Tables) -> DataFrame:
    """Teachers, all or nothing: user, upper-cased subjects and weekly working hours from the sign-up arrays."""
    v = F.col("v")
    reqs = _signups(t, [R.TEACHER_SIGNUP]).join(_taken_names(t), "username", "left")
    before = first_reason(("malformed", ~F.col("is_object")), ("name_taken", F.col("name_exists")),
                          *user_rules(v), ("bad_subjects", ~_subjects_ok(v)), ("bad_hours", ~_hours_ok(v)))
    reqs = _first_claim(reqs.withColumn("pre", before), F.col("pre").isNull(), "username")
    reason = F.coalesce(F.col("pre"), F.when(F.col("request_id") != F.col("first_claim"), F.lit("name_taken")))
    ok = reason.isNull()
    subjects = F.transform(_subjects(v), lambda e: F.upper(F.try_variant_get(e, "$", "string")))
    hours = F.lit(0)
    for day in WEEKDAYS:
        hours = hours + F.coalesce(F.size(_day_array(v, day)), F.lit(0))
    return reqs.select("request_id", "username", ok.alias("accepted"), reason.alias("reason"),
                       F.when(ok, F.size(F.array_distinct(subjects))).alias("subject_count"),
                       F.when(ok, hours).cast("int").alias("hour_count"))


def unpivot_working_hours(t: Tables) -> DataFrame:
    """Teacher sign-ups' seven weekday time arrays as (request_id, day, time_s) rows, Monday = 0."""
    reqs = R.parsed_requests(t.api_requests, [R.TEACHER_SIGNUP]).filter("is_object")
    v = F.col("v")
    per_day = F.array(*[F.struct(F.lit(i).alias("day"), F.transform(_day_array(v, d), _element_seconds).alias("secs"))
                        for i, d in enumerate(WEEKDAYS)])
    rows = (reqs.select("request_id", _hours_ok(v).alias("all_valid"), F.explode(per_day).alias("d"))
            .select("request_id", "all_valid", F.col("d.day").alias("day"), F.explode("d.secs").alias("time_s"))
            .filter(F.col("time_s").isNotNull()))
    return rows.select("request_id", "day", "time_s", "all_valid").distinct()


def create_classrooms(t: Tables) -> DataFrame:
    """Classrooms from requests: type upper-cased, parent 0 as null, one-to-one rules, unique names."""
    v = F.col("v")
    reqs = R.parsed_requests(t.api_requests, [R.CLASSROOM])
    name = json_string(v, "classroomName")
    parent = json_id(v, "parentID")
    df = reqs.select("request_id", "is_object", name.alias("name"),
                     F.upper(json_string(v, "classtype")).alias("class_type"),
                     json_id(v, "maxStudents").try_cast("int").alias("max_students"),
                     json_id(v, "managerID").alias("manager_id"),
                     F.when(parent != 0, parent).alias("parent_id"))
    pre = first_reason(
        ("malformed", ~F.col("is_object")),
        ("missing_field", F.col("name").isNull() | (F.col("name") == "") | F.col("max_students").isNull()
         | F.col("manager_id").isNull()),
        ("bad_type", ~F.coalesce(F.col("class_type").isin("SUPPORT", "GENERAL"), F.lit(False))),
        ("bad_support", (F.col("class_type") == "SUPPORT")
         & (F.col("parent_id").isNull() | (F.col("max_students") != 1))),
    )
    rooms = t.classrooms.select(F.lower("name").alias("name_key")).distinct().withColumn("exists", F.lit(True))
    df = _first_claim(df.withColumn("pre", pre).withColumn("name_key", F.lower("name")).join(rooms, "name_key", "left"),
                      F.col("pre").isNull(), "name_key")
    reason = F.coalesce(F.col("pre"), F.when(F.col("exists") | (F.col("request_id") != F.col("first_claim")),
                                             F.lit("name_taken")))
    return df.select("request_id", "name", "class_type", "max_students", "parent_id", reason.isNull().alias("accepted"),
                     reason.alias("reason"))


def assign_managers(t: Tables) -> DataFrame:
    """Round-robin: the i-th onboarding request (by request_id) gets manager number i mod n (by user_id)."""
    reqs = (R.distinct_requests(t.api_requests, [R.SUPPORT_STUDENT, R.TEACHER_SIGNUP]).select("request_id")
            .withColumn("_all", F.lit(0)))
    numbered = split_rank(reqs, ["_all"], "request_id", "i")
    managers = (t.users.filter(F.col("role") == "MANAGER").select(F.col("user_id").alias("manager_id"))
                .withColumn("_all", F.lit(0)))
    ranked = split_rank(managers, ["_all"], "manager_id", "m")
    count = managers.count()
    if count == 0:
        return numbered.select("request_id", F.lit(None).cast("bigint").alias("manager_id"))
    slots = numbered.withColumn("m", F.pmod(F.col("i") - 1, F.lit(count)) + 1)
    return slots.join(ranked.select("m", "manager_id"), "m").select("request_id", "manager_id")


def link_parents(t: Tables, links: DataFrame) -> DataFrame:
    """Role-checked parent links: (request_id, parent_id, student_id) in, a verdict per request out.

    Refused when the parent is not a PARENT user, the student not a STUDENT
    user, or the pair is already linked (stored, or by an earlier request).
    """
    roles = t.users.select("user_id", "role")
    stored = t.parent_links.select("parent_id", "student_id").distinct().withColumn("stored", F.lit(True))
    df = (links.join(roles.select(F.col("user_id").alias("parent_id"), F.col("role").alias("parent_role")),
                     "parent_id", "left")
          .join(roles.select(F.col("user_id").alias("student_id"), F.col("role").alias("student_role")),
                "student_id", "left")
          .join(stored, ["parent_id", "student_id"], "left"))
    pre = first_reason(("bad_parent", F.coalesce(F.col("parent_role") != "PARENT", F.lit(True))),
                       ("bad_student", F.coalesce(F.col("student_role") != "STUDENT", F.lit(True))))
    df = df.withColumn("pre", pre)
    firsts = (df.filter(F.col("pre").isNull()).groupBy("parent_id", "student_id")
              .agg(F.min("request_id").alias("first_claim")))
    df = df.join(firsts, ["parent_id", "student_id"], "left")
    reason = F.coalesce(F.col("pre"), F.when(F.col("stored") | (F.col("request_id") != F.col("first_claim")),
                                             F.lit("exists")))
    return df.select("request_id", "parent_id", "student_id", reason.isNull().alias("accepted"),
                     reason.alias("reason"))


def enroll_students(t: Tables, requests: DataFrame) -> DataFrame:
    """Seat students in request order until each room is full: (request_id, classroom_id, student_id) in.

    Refused: an unknown room, a member who is not a STUDENT user, a pair
    already enrolled (stored or requested earlier), then a full room. Seats are
    counted with a per-room rank computed in request-id ranges, so a popular
    room does not rank all its requests in one task.
    """
    rooms = t.classrooms.select("classroom_id", "max_students", F.lit(True).alias("room_ok"))
    students = t.users.filter(F.col("role") == "STUDENT").select(F.col("user_id").alias("student_id"),
                                                                 F.lit(True).alias("student_ok"))
    stored = t.enrollments.select("classroom_id", "student_id").distinct().withColumn("stored", F.lit(True))
    seated = t.enrollments.groupBy("classroom_id").agg(F.count("*").alias("seated"))
    df = (requests.join(rooms, "classroom_id", "left").join(students, "student_id", "left")
          .join(stored, ["classroom_id", "student_id"], "left"))
    df = df.withColumn("pre", first_reason(("unknown_classroom", F.col("room_ok").isNull()),
                                           ("bad_student", F.col("student_ok").isNull())))
    firsts = (df.filter(F.col("pre").isNull()).groupBy("classroom_id", "student_id")
              .agg(F.min("request_id").alias("first_claim")))
    df = (df.join(firsts, ["classroom_id", "student_id"], "left")
          .withColumn("pre", F.coalesce(F.col("pre"), F.when(F.col("stored") | (F.col("request_id")
                                                                                 != F.col("first_claim")),
                                                             F.lit("exists")))))
    ranked = split_rank(df.filter(F.col("pre").isNull()).select("request_id", "classroom_id"), ["classroom_id"],
                        "request_id", "seat_rank")
    df = df.join(ranked.select("request_id", "seat_rank"), "request_id", "left").join(seated, "classroom_id", "left")
    full = F.coalesce(F.col("seated"), F.lit(0)) + F.col("seat_rank") - 1 >= F.col("max_students")
    reason = F.coalesce(F.col("pre"), F.when(full, F.lit("room_full")))
    return df.select("request_id", "classroom_id", "student_id", reason.isNull().alias("accepted"),
                     reason.alias("reason"))


def assign_subjects(t: Tables) -> DataFrame:
    """teacher_subjects rows of accepted teacher sign-ups: distinct upper-cased subjects under one manager."""
    decided = onboard_teachers(t).filter("accepted").select("request_id")
    reqs = R.parsed_requests(t.api_requests, [R.TEACHER_SIGNUP]).join(decided, "request_id", "left_semi")
    subjects = reqs.select("request_id", F.explode(F.array_distinct(F.transform(
        _subjects(F.col("v")), lambda e: F.upper(F.try_variant_get(e, "$", "string"))))).alias("subject"))
    return subjects.join(assign_managers(t), "request_id", "left").select("request_id", "subject", "manager_id")
