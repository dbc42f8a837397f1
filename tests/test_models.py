"""Operators without a SQL statement, checked against brute-force Python models over the whole tables."""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from classbook.operators import  onboarding
from classbook.plans import apply
from classbook.sources.tables import load_tables

from school import sf_dir, tiny_tables, user

DATASETS = ["sf0.01", "odd"]
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
HMS = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


@pytest.fixture(scope="module", params=DATASETS)
def tables(request, spark):
    return load_tables(spark, sf_dir(request.param))


def serial_bookings(validated, teachers, rooms, slots, credits):
    """Insert requests one by one as a serial database would."""
    held = set()
    for s in slots:
        for owner, key in (("teacher", s.teacher_id), ("room", s.classroom_id)):
            for when, value in (("day", s.day), ("date", s.date)):
                if key is not None and value is not None and s.time_s is not None:
                    held.add((owner, when, key, value, s.time_s))
    balance = dict(credits)
    out = {}
    for r in sorted(validated, key=lambda r: r.request_id):
        if r.reason is not None:
            out[r.request_id] = r.reason
            continue
        if r.teacher_id not in teachers:
            out[r.request_id] = "unknown_teacher"
            continue
        if r.classroom_id not in rooms:
            out[r.request_id] = "unknown_classroom"
            continue
        when, value = ("day", r.day) if r.day is not None else ("date", r.date)
        keys = {("teacher", when, r.teacher_id, value, r.time_s), ("room", when, r.classroom_id, value, r.time_s)}
        if keys & held:
            out[r.request_id] = "slot_clash"
            continue
        held |= keys
        kind, parent = rooms[r.classroom_id]
        if kind == "SUPPORT":
            if balance.get(parent) is None or balance[parent] < 1:
                out[r.request_id] = "no_credit"
                continue
            balance[parent] -= 1
        out[r.request_id] = None
    return out


def test_links_and_seats_follow_the_accepted_signups(spark, tables):
    signups = tables.api_requests.filter("route LIKE '/user/insert/student/%'").dropDuplicates(["request_id"]).collect()
    bodies = {r.request_id: r.body for r in signups}
    one_to_one = {r.request_id: r.username for r in onboarding.onboard_support_students(tables).filter("accepted").collect()}
    claimed = tables.with_frames(users=tables.users.unionByName(
        spark.createDataFrame([(name,) for name in one_to_one.values()], "username string"), allowMissingColumns=True))
    group = {r.request_id: r.classroom_id for r in onboarding.onboard_general_students(claimed).filter("accepted").collect()}
    assert len({json.loads(bodies[i])["username"].lower() for i in (*one_to_one, *group)}) == len(one_to_one) + len(group)

    with_users, rows = apply.student_signups(tables)
    links = onboarding.link_parents(with_users, rows.select("request_id", "parent_id", "student_id")).collect()
    first = tables.users.agg(F.max("user_id")).first()[0] + 1
    new_ids = {request_id: first + n for n, request_id in enumerate(sorted([*one_to_one, *group]))}
    assert {(r.request_id, r.parent_id, r.student_id, r.accepted) for r in links} == {
        (i, int(json.loads(bodies[i])["parentID"]), student, True) for i, student in new_ids.items()}
    seats = onboarding.enroll_students(with_users, rows.filter("classroom_id IS NOT NULL").select("request_id", "classroom_id", "student_id")).collect()
    assert {(r.request_id, r.classroom_id, r.student_id, r.accepted) for r in seats} == {(i, room, new_ids[i], True) for i, room in group.items()}


def test_links_and_seats_are_refused_by_the_first_failing_rule(spark):
    users = [user(1, "PARENT"), user(2, "STUDENT"), user(3, "STUDENT"), user(4, "TEACHER"), user(5, "STUDENT")]
    t = tiny_tables(spark, users=users, parent_links=[(1, 2)], classrooms=[(7, "r", 2, 4, "GENERAL", 0)], enrollments=[(7, 2)])
    asked = spark.createDataFrame([(1, 1, 2), (2, 1, 3), (3, 1, 3), (4, 4, 3), (5, 1, 4), (6, 9, 3), (7, None, 3)], "request_id long, parent_id long, student_id long")
    assert {r.request_id: r.reason for r in onboarding.link_parents(t, asked).collect()} == {
        1: "exists", 2: None, 3: "exists", 4: "bad_parent", 5: "bad_student", 6: "bad_parent", 7: "bad_parent"}
    asked = spark.createDataFrame([(1, 7, 2), (2, 7, 3), (3, 7, 3), (4, 7, 5), (5, 7, 4), (6, 8, 5)], "request_id long, classroom_id long, student_id long")
    assert {r.request_id: r.reason for r in onboarding.enroll_students(t, asked).collect()} == {
        1: "exists", 2: None, 3: "exists", 4: "room_full", 5: "bad_student", 6: "unknown_classroom"}


def test_subjects_follow_the_accepted_teachers(tables):
    accepted = {r.request_id for r in onboarding.onboard_teachers(tables).filter("accepted").collect()}
    managers = {r.request_id: r.manager_id for r in onboarding.assign_managers(tables).collect()}
    bodies = tables.api_requests.filter("route = '/user/insert/teacher'").collect()
    want = {(r.request_id, subject.upper(), managers.get(r.request_id)) for r in bodies if r.request_id in accepted for subject in json.loads(r.body)["subject"]}
    got = [tuple(r) for r in onboarding.assign_subjects(tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def teacher_model(body):
    """(all_valid, {(day, time_s)}) of a teacher sign-up body, by plain JSON parsing."""
    try:
        data = json.loads(body)
    except ValueError:
        return None
    if not isinstance(data, dict):
        return None
    rows, valid = set(), True
    for i, day in enumerate(WEEKDAYS):
        times = data.get(day)
        if not isinstance(times, list):
            valid = False
            continue
        secs = []
        for x in times:
            if isinstance(x, str) and HMS.fullmatch(x):
                secs.append(int(x[:2]) * 3600 + int(x[3:5]) * 60 + int(x[6:]))
            else:
                valid = False
        if len(set(secs)) != len(secs):
            valid = False
        rows |= {(i, s) for s in secs}
    return valid, rows


def test_unpivot_matches_json_model(tables):
    reqs = tables.api_requests.filter("route = '/user/insert/teacher'").dropDuplicates(["request_id"]).collect()
    expected = set()
    for r in reqs:
        model = teacher_model(r.body)
        if model is not None:
            expected |= {(r.request_id, day, s, model[0]) for day, s in model[1]}
    got = {tuple(r) for r in onboarding.unpivot_working_hours(tables).collect()}
    assert got == expected


def test_teacher_hour_counts_match_model(tables):
    bodies = {r.request_id: r.body for r in
              tables.api_requests.filter("route = '/user/insert/teacher'").dropDuplicates(["request_id"]).collect()}
    for r in onboarding.onboard_teachers(tables).collect():
        model = teacher_model(bodies[r.request_id])
        if r.accepted:
            assert model[0] and r.hour_count == len(model[1])
            subjects = json.loads(bodies[r.request_id])["subject"]
            assert r.subject_count == len({s.upper() for s in subjects})
        elif r.reason == "bad_hours":
            assert model is not None and not model[0]
