"""Boundary cases of the school rules, on small tables built here (all rows are made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from classbook.functions.clock import hms_to_seconds, parse_iso_date
from classbook.operators import (availability, billing, joins, onboarding, stats)
from classbook.sources import requests as R

from school import d, request, tiny_tables, ts, user

H11 = 11 * 3600


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _join_tables(spark, bodies, start=H11, day="2026-10-05"):
    return tiny_tables(
        spark, users=[user(10, "STUDENT"), user(11, "STUDENT")],
        class_sessions=[(100, 5, None, 2, 7, d(day), start)],
        api_requests=[request(i, R.JOIN, json.dumps({"sessionID": 100}), actor=a, at=at)
                      for i, (a, at) in enumerate(bodies, start=1)],
    )


def test_join_window_is_inclusive_by_minute(spark):
    times = ["2026-10-05 10:49:59", "2026-10-05 10:50:00", "2026-10-05 11:50:59", "2026-10-05 11:51:00"]
    t = _join_tables(spark, [(10, at) for at in times])
    got = _rows(joins.admit_joins(t), "request_id", "reason")
    assert got == [(1, "outside_window"), (2, None), (3, None), (4, "outside_window")]


def test_join_window_counts_whole_minutes_around_an_odd_start(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = ["09:50:45", "09:51:00", "10:50:59", "10:51:10"]
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            t = _join_tables(spark, [(10, f"2026-10-05 {at}") for at in times], start=10 * 3600 + 30)
            assert _rows(joins.admit_joins(t), "request_id", "accepted") == [(1, False), (2, True), (3, True), (4, False)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_repeat_join_keeps_first_time_and_repeat_cancel_is_refused(spark):
    t = _join_tables(spark, [(10, "2026-10-05 11:05:00"), (10, "2026-10-05 11:01:00")])
    got = _rows(joins.admit_joins(t), "request_id", "accepted", "joined_at")
    assert got == [(1, True, dt.datetime(2026, 10, 5, 11, 1)), (2, True, dt.datetime(2026, 10, 5, 11, 1))]
    cancels = tiny_tables(
        spark, users=[user(10, "STUDENT")], class_sessions=[(100, 5, None, 2, 7, d("2026-10-05"), H11)],
        api_requests=[request(1, R.CANCEL, '{"sessionID": 100}', actor=10),
                      request(2, R.CANCEL, '{"sessionID": "100"}', actor=10),
                      request(3, R.CANCEL, '{"sessionID": -4}', actor=10),
                      request(4, R.CANCEL, '{"sessionID": 100', actor=10)])
    got = _rows(joins.cancel_sessions(cancels), "request_id", "reason")
    assert got == [(1, None), (2, "repeat"), (3, "malformed"), (4, "malformed")]


def test_dated_slot_blocks_its_weekday(spark):
    t = tiny_tables(spark, working_hours=[(3, 0, H11), (3, 0, H11 + 3600)],
                    timetable=[(7, "One-off", None, d("2026-10-12"), H11, None, 5, 3, False)])
    assert _rows(availability.free_slots(t), "teacher_id", "day", "time_s") == [(3, 0, H11 + 3600)]


def test_fully_booked_teacher_is_listed_without_hours(spark):
    t = tiny_tables(spark, users=[user(3, "TEACHER", username="ct")],
                    teacher_subjects=[(3, "COMPUTER SCIENCE", 2), (3, "Computer Science", 2)],
                    working_hours=[(3, 1, H11)], timetable=[(7, "CS", 1, None, H11, None, 5, 3, True)])
    got = _rows(availability.subject_availability(t), "subject_index", "subject", "teacher_name", "day", "time_s")
    assert got == [(8, "Computer science", "ct", None, None)]


def test_scheduled_count_is_strictly_after_cutoff(spark):
    t = tiny_tables(
        spark, users=[user(10, "STUDENT"), user(3, "TEACHER")], enrollments=[(5, 10)],
        class_sessions=[(1, 5, None, 3, 7, d("2024-01-15"), H11), (2, 5, None, 3, 7, d("2024-01-16"), H11),
                        (3, 5, None, 3, 7, d("2024-02-20"), H11)])
    got = dict(_rows(stats.classes_scheduled(t, dt.date(2024, 2, 15)), "user_id", "count"))
    assert got == {10: 2, 3: 0}
    row = stats.user_stats(t, dt.date(2024, 2, 15)).filter("user_id = 3").first()
    assert (row.total_classes, row.total_taken, row.payment_value) == (0, 0, None)


def test_month_back_cutoff_clamps_at_month_end(spark):
    t = tiny_tables(spark, users=[user(10, "STUDENT")], enrollments=[(5, 10)],
                    class_sessions=[(1, 5, None, 3, 7, d("2026-02-28"), H11), (2, 5, None, 3, 7, d("2026-03-01"), H11)])
    assert _rows(stats.classes_scheduled(t, dt.date(2026, 3, 31)), "count") == [(1,)]


def test_password_rules_in_order(spark):
    passwords = ["Ab1!", "abcdefg1!", "Abcdefgh!", "Abcdefg1_", "Abcdefg1!", "ABCDEFG1!", "Abcdefghijklmnopqrs1!"]
    reqs = [request(i, R.PARENT_SIGNUP, json.dumps({"username": f"n{i}", "firstname": "A", "lastname": "B",
                                                    "password": p, "country": "GB"}))
            for i, p in enumerate(passwords, start=1)]
    reqs.append(request(20, R.PARENT_SIGNUP, json.dumps({"username": 5, "firstname": "A", "lastname": "B",
                                                         "password": "Abcdefg1!", "country": "GB"})))
    reqs.append(request(21, R.PARENT_SIGNUP, "[1, 2]"))
    t = tiny_tables(spark, api_requests=reqs)
    got = _rows(onboarding.validate_users(t), "request_id", "reason")
    assert got == [(1, "password_length"), (2, "no_upper"), (3, "no_digit"), (4, "no_special"), (5, None),
                   (6, "no_lower"), (7, "password_length"), (20, "empty_field"), (21, "malformed")]


def _booking_tables(spark, bodies, credits=None):
    rooms = [(21, "R1", 10, None, "GENERAL", None), (22, "R2", 10, None, "GENERAL", None),
             (23, "One", 1, None, "SUPPORT", 40)]
    accounts = [] if credits is None else [(1, "SUPPORT_CREDITS", 40, None, credits, None, None, None, None,
                                            ts("2026-01-01 00:00:00"))]
    return tiny_tables(spark, users=[user(11, "TEACHER"), user(12, "TEACHER"), user(40, "PARENT")],
                       classrooms=rooms, billing_accounts=accounts,
                       api_requests=[request(i, R.BOOKING_WEEKLY, json.dumps(b)) for i, b in enumerate(bodies, 1)])


def _signup(username, first="Sam", **extra):
    body = {"username": username, "firstname": first, "lastname": "Lee", "password": "Abcdefg1!", "country": "GB"}
    body.update(extra)
    return json.dumps(body)


def test_last_free_seat_goes_to_lower_request(spark):
    t = tiny_tables(spark, users=[user(40, "PARENT")], classrooms=[(21, "R1", 2, None, "GENERAL", None)],
                    enrollments=[(21, 99)],
                    api_requests=[request(2, R.GENERAL_STUDENT, _signup("kid2", parentID=40, classroom=21)),
                                  request(1, R.GENERAL_STUDENT, _signup("kid1", parentID=40, classroom="21"))])
    got = _rows(onboarding.onboard_general_students(t), "request_id", "reason", "paid_till")
    assert got == [(1, None, dt.date(2026, 12, 16)), (2, "room_full", None)]


def test_support_room_names(spark):
    t = tiny_tables(spark, users=[user(40, "PARENT")],
                    api_requests=[request(1, R.SUPPORT_STUDENT, _signup("a" * 12, parentID=40)),
                                  request(2, R.SUPPORT_STUDENT, _signup("b" * 13, parentID=40)),
                                  request(3, R.SUPPORT_STUDENT, _signup("c" * 9, parentID=40, className="Own room"))])
    got = _rows(onboarding.onboard_support_students(t), "request_id", "room_name")
    assert got == [(1, "a" * 12 + "_SupportClass"), (2, "Sam_SupportClass"), (3, "Own room")]


def test_fee_account_opens_two_days_ahead_in_a_leap_year(spark):
    t = tiny_tables(spark, users=[user(40, "PARENT"), user(10, "STUDENT")], parent_links=[(40, 10), (40, 10)],
                    classrooms=[(21, "R1", 10, None, "GENERAL", None)], enrollments=[(21, 10)])
    assert _rows(billing.open_fee_accounts(t, dt.date(2024, 2, 28)), "parent_id", "paid_till", "amount") == [
        (40, dt.date(2024, 3, 1), 120)]


def test_unpivot_seven_days_of_four_times(spark):
    days = {day: ["08:00:00", "09:00:00", "10:30:00", "17:00:00"] for day in onboarding.WEEKDAYS}
    t = tiny_tables(spark, api_requests=[request(1, R.TEACHER_SIGNUP, json.dumps(days))])
    rows = onboarding.unpivot_working_hours(t).collect()
    assert len(rows) == 28 and all(r.all_valid for r in rows)


def test_date_and_time_parsing(spark):
    df = spark.createDataFrame([("2023-02-29", "24:00:00"), ("2024-02-29", "23:59:59"), ("2024-2-01", "7:00:00")],
                               "dt string, tm string")
    got = df.select(parse_iso_date(F.col("dt")), hms_to_seconds(F.col("tm"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (dt.date(2024, 2, 29), 86399), (None, None)]


def test_permission_matrix_limits_parents_to_one_to_one_rooms(spark):
    from classbook.operators import identity

    t = tiny_tables(
        spark, users=[user(1, "ADMIN"), user(40, "PARENT"), user(2, "MANAGER")],
        classrooms=[(21, "R1", 10, None, "GENERAL", None), (23, "One", 1, None, "SUPPORT", 40)],
        api_requests=[request(1, R.CLASSROOM, '{"classtype": "support"}', actor=40),
                      request(2, R.CLASSROOM, '{"classtype": "GENERAL"}', actor=40),
                      request(3, R.BOOKING_DATED, '{"classroom": 23}', actor=40),
                      request(4, R.BOOKING_WEEKLY, '{"classroom": "21"}', actor=40),
                      request(5, R.BOOKING_WEEKLY, '{"classroom": 21}', actor=2),
                      request(6, R.PARENT_SIGNUP, "{}", actor=None),
                      request(7, R.JOIN, '{"sessionID": 1}', actor=40)])
    matrix = dict(_rows(identity.authorize_requests(t, policy="matrix"), "request_id", "allowed"))
    assert matrix == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False, 7: True}
    routes = dict(_rows(identity.authorize_requests(t), "request_id", "allowed"))
    assert routes == {1: False, 2: False, 3: True, 4: True, 5: True, 6: True, 7: True}


def test_a_body_is_one_json_value(spark):
    bodies = ['{"a":1}', ' {"a":1} ', '{"a":1,"a":2}', '{"a":1} trailing', '{"a":1}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] [',
              '{"a":1}} {', '[1]', '{"a":', '']
    t = tiny_tables(spark, api_requests=[(i, "/portal/join", 1, ts("2026-12-14 10:00:00"), body) for i, body in enumerate(bodies)])
    got = dict(R.parsed_requests(t.api_requests).select("request_id", "is_object").collect())
    assert sorted(i for i in got if got[i]) == [0, 1, 2]


def test_an_oversized_number_rejects_its_own_request_only(spark):
    room = {"classroomName": "A", "maxStudents": 99999999999, "managerID": 1, "classtype": "GENERAL", "parentID": 0}
    t = tiny_tables(spark, users=[user(1, "MANAGER"), user(2, "PARENT")],
                    billing_accounts=[(1, "SUPPORT_CREDITS", 2, None, None, None, None, None, None, None)],
                    api_requests=[request(1, "/user/insert/classroom", json.dumps(room)),
                                  request(2, "/user/insert/classroom", json.dumps(room | {"classroomName": "B", "maxStudents": 9})),
                                  request(3, "/portal/topup", '{"Parentid": 2, "classesAdded": 3000000000}'),
                                  request(4, "/portal/topup", '{"Parentid": 2, "classesAdded": 3}')])
    assert _rows(onboarding.create_classrooms(t), "request_id", "accepted") == [(1, False), (2, True)]
    # The parent has an account, though without a balance.
    assert _rows(billing.top_up_credits(t), "request_id", "accepted", "new_balance") == [(3, False, None), (4, True, 3)]


def test_join_window_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["02:19:59", "02:20:00", "02:25:00", "03:20:59", "03:21:00"]
        t = tiny_tables(spark, users=[user(3, "STUDENT")], class_sessions=[(9, 5, None, 2, 7, d("2026-03-08"), 2 * 3600 + 1800)],
                        api_requests=[request(i, "/portal/join", '{"sessionID": 9}', 3, f"2026-03-08 {time}") for i, time in enumerate(times)])
        assert _rows(joins.admit_joins(t), "request_id", "accepted") == [(0, False), (1, True), (2, True), (3, True), (4, False)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
