"""Runnable jobs: each takes a session and the folder holding the tables and returns its result.

These are the entry points a scheduler or a notebook calls. Each one reads the
tables it needs with their declared schemas, takes its dates from the session
conf (see ``classbook.plans.config``), and returns a lazy DataFrame; nothing
runs until the caller writes or collects it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.operators import (attendance, availability, billing, booking, identity, integrity, joins, onboarding,
                                 rosters, stats, timetable)
from classbook.plans import apply, config, documents
from classbook.sources.requests import request_records
from classbook.session import scratch_path
from classbook.sources.tables import load_tables
from classbook.streaming import joins as stream_joins_ops
from classbook.streaming import requests as stream_requests
from classbook.streaming import sessions as stream_sessions_ops


# Attendance and statistics

def attendance_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session crossed with each enrolled student, with the student's own join time and session details."""
    return attendance.attendance_detail(load_tables(spark, tables_dir))


def attendance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance status rows as each user may see them, with a display date and a title."""
    return attendance.attendance_report(load_tables(spark, tables_dir))


def weekly_attendance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per classroom and week (Monday start): on-time, late, missed and cancelled student-session pairs."""
    return attendance.weekly_attendance_summary(load_tables(spark, tables_dir))


def approx_daily_active_joiners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class date, a HyperLogLog++ estimate of distinct joining users (relative error about 1%)."""
    return attendance.approx_daily_active_joiners(load_tables(spark, tables_dir))


def join_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per classroom, the exact join count and approximate median and 90th percentile join delay in seconds."""
    return attendance.join_delay_quantiles(load_tables(spark, tables_dir))


def student_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per starting week, how many students attend in each later week."""
    return attendance.student_retention(load_tables(spark, tables_dir))


def teacher_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each teacher is owed for the classes since their last payment; ``apply_payroll`` settles it."""
    return stats.teacher_payroll(load_tables(spark, tables_dir), config.as_of(spark))


def classes_scheduled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the distinct visible sessions dated after their cutoff, cancelled ones included."""
    return stats.classes_scheduled(load_tables(spark, tables_dir), config.as_of(spark))


def classes_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the distinct sessions after their cutoff with a join they can see."""
    return stats.classes_taken(load_tables(spark, tables_dir), config.as_of(spark))


def teacher_pay_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per TEACHER user: the TEACHER_RATE account with the latest last_paid (higher rate on a tie), or nulls."""
    return stats.teacher_pay_terms(load_tables(spark, tables_dir))


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-page statistics per user: both counts, the constant average score, and the teacher's rate."""
    return stats.user_stats(load_tables(spark, tables_dir), config.as_of(spark))


# Billing

def support_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits visible to each linked parent with an account and to each of their children."""
    return billing.support_balance(load_tables(spark, tables_dir))


def fee_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GENERAL_FEE accounts paid up on ``as_of``, once for the paying parent and once for the student."""
    return billing.fee_status(load_tables(spark, tables_dir), config.as_of(spark))


def has_support_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: whether their family has a one-to-one room (the owning linked parent and all their children)."""
    return billing.has_support_class(load_tables(spark, tables_dir))


def has_support_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students: a linked parent holds a credit account. Parents: they are linked and hold one. Others: null."""
    return billing.has_support_account(load_tables(spark, tables_dir))


def classroom_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room: whether it is one-to-one (SUPPORT) and the parent charged for its bookings (0 for group rooms)."""
    return billing.classroom_payer(load_tables(spark, tables_dir))


def open_support_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parents named in one-to-one student sign-ups: open a two-credit account unless one exists."""
    return billing.open_support_accounts(load_tables(spark, tables_dir))


def open_fee_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked PARENT-STUDENT pairs, the student in a group room, that lack a GENERAL_FEE account."""
    return billing.open_fee_accounts(load_tables(spark, tables_dir), config.as_of(spark))


def unpaid_general_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-class students whose latest fee is paid only to before ``as_of``, or who have none."""
    return billing.unpaid_general_students(load_tables(spark, tables_dir), config.as_of(spark))


def debit_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-to-one booking request: charged or refused for lack of credit, and the balance after it."""
    return billing.debit_credits(load_tables(spark, tables_dir))


def top_up_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add purchased credits to parents' accounts; parents without an account are refused."""
    return billing.top_up_credits(load_tables(spark, tables_dir))


# Users, rosters and rooms

def catalog_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's stored country with its catalog index (0-11), null when the catalog lacks it."""
    return identity.catalog_lookup(load_tables(spark, tables_dir))


def username_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each username proposed in sign-up requests, as given, and whether no user holds it ignoring case."""
    return identity.username_availability(load_tables(spark, tables_dir))


def account_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data part of login per user: role, one-to-one family flag, and for students whether fees are paid."""
    return identity.account_profile(load_tables(spark, tables_dir), config.as_of(spark))


def user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and role of every user id referenced by links, enrollments, joins and cancellations."""
    return identity.user_directory(load_tables(spark, tables_dir))


def authorize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request marked allowed or denied."""
    return identity.authorize_requests(load_tables(spark, tables_dir))


def student_classrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(student_id, classroom_id) for enrollments of STUDENT users."""
    return rosters.student_classrooms(load_tables(spark, tables_dir))


def manager_classrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(manager_id, classroom_id) for rooms whose manager is a MANAGER user."""
    return rosters.manager_classrooms(load_tables(spark, tables_dir))


def parent_classrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(parent_id, classroom_id): a linked child's rooms or owned rooms, among rooms with a parent-linked student."""
    return rosters.parent_classrooms(load_tables(spark, tables_dir))


def student_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parent per STUDENT user: the lowest linked parent id, or null."""
    return rosters.student_parent(load_tables(spark, tables_dir))


def student_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For parents, managers and admins: the distinct students they look after, with display names."""
    return rosters.student_roster(load_tables(spark, tables_dir))


def teacher_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For parents, managers and admins: distinct (teacher, subject) of teachers with relevant slots."""
    return rosters.teacher_roster(load_tables(spark, tables_dir))


def bookable_classrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(viewer_id, classroom_id, name): rooms a user may book into, among rooms with a parent-linked student."""
    return rosters.bookable_classrooms(load_tables(spark, tables_dir))


# Timetable and sessions

def timetable_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot each user may see, with room type and name, timing, teacher name and class name."""
    return timetable.timetable_view(load_tables(spark, tables_dir))


def slots_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(slot_id, due_date, classroom_id, teacher_id, time_s) for each slot due on each date of the range."""
    return timetable.slots_due(load_tables(spark, tables_dir), config.conf_date(spark, "classbook.termStart"),
                               config.conf_date(spark, "classbook.termEnd"))


def double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers and students who are due in several classes at the same time, over the term."""
    return timetable.double_bookings(load_tables(spark, tables_dir), config.conf_date(spark, "classbook.termStart"),
                                     config.conf_date(spark, "classbook.termEnd"))


def materialize_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job for one date: the sessions to append. Rerunning after the append yields nothing."""
    return timetable.materialize_sessions(load_tables(spark, tables_dir),
                                          config.conf_date(spark, "classbook.sessionDate"))


def catch_up_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After an outage: the daily job's sessions for every date of the range, as one job."""
    return timetable.catch_up_sessions(load_tables(spark, tables_dir), config.conf_date(spark, "classbook.catchUpFrom"),
                                       config.conf_date(spark, "classbook.catchUpTo"))


def backfill_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions requested by slot, date and time for days the daily job missed, first request wins."""
    return timetable.backfill_sessions(load_tables(spark, tables_dir))


def day_agenda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the sessions on ``as_of`` they can see, with start time and cancellation flag."""
    return timetable.day_agenda(load_tables(spark, tables_dir), config.as_of(spark))


def session_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot with its sessions and their cancellations; slots and sessions without any are kept."""
    return timetable.session_log(load_tables(spark, tables_dir))


# Teacher availability

def teacher_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly working hours, of all teachers or of those in ``teachers`` (a ``teacher_id`` column)."""
    return availability.teacher_hours(load_tables(spark, tables_dir))


def free_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working hours not blocked by a slot of the same teacher on that weekday and time."""
    return availability.free_slots(load_tables(spark, tables_dir))


def subject_teachers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every teacher-subject row of a known user, with the teacher's account details; repeats are kept."""
    return availability.subject_teachers(load_tables(spark, tables_dir))


def subject_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog subject -> teacher -> free weekly hour, one row per leaf."""
    return availability.subject_availability(load_tables(spark, tables_dir))


# Requests, onboarding and bookings

def parse_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed record per request: route, actor, time, whether the body is a JSON object and its key count."""
    return request_records(load_tables(spark, tables_dir).api_requests)


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sign-up request (not classroom creation) with the first failing field or password rule."""
    return onboarding.validate_users(load_tables(spark, tables_dir))


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent, manager and admin sign-ups: accepted ones get a new user id; the first claim on a name wins."""
    return onboarding.register_users(load_tables(spark, tables_dir))


def onboard_support_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-to-one students, all or nothing: user, parent link, private room, enrollment, credit account."""
    return onboarding.onboard_support_students(load_tables(spark, tables_dir))


def onboard_general_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-class students, all or nothing: user, parent link, enrollment within capacity, fee account."""
    return onboarding.onboard_general_students(load_tables(spark, tables_dir))


def onboard_teachers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers, all or nothing: user, upper-cased subjects and weekly working hours from the sign-up arrays."""
    return onboarding.onboard_teachers(load_tables(spark, tables_dir))


def create_classrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classrooms from requests: type upper-cased, parent 0 as null, one-to-one rules, unique names."""
    return onboarding.create_classrooms(load_tables(spark, tables_dir))


def assign_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-robin: the i-th onboarding request (by request_id) gets manager number i mod n (by user_id)."""
    return onboarding.assign_managers(load_tables(spark, tables_dir))


def unpivot_working_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teacher sign-ups' seven weekday time arrays as (request_id, day, time_s) rows, Monday = 0."""
    return onboarding.unpivot_working_hours(load_tables(spark, tables_dir))


def validate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking requests normalised (name, weekday or date, time, teacher, room) with the first failing rule."""
    return booking.validate_bookings(load_tables(spark, tables_dir))


def book_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide booking requests: validation, unknown ids, slot clashes in request order, then credits."""
    return booking.book_classes(load_tables(spark, tables_dir))


def admit_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join request: admitted or the first failing rule, and the pair's recorded join time."""
    return joins.admit_joins(load_tables(spark, tables_dir))


def cancel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cancel request: recorded, or refused with the first failing rule (a repeat is refused)."""
    return joins.cancel_sessions(load_tables(spark, tables_dir))


# Integrity

def check_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, column_name, id, rows) for ids whose user is missing or has the wrong role."""
    return integrity.check_roles(load_tables(spark, tables_dir))


def check_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classrooms holding more distinct members than ``max_students``."""
    return integrity.check_capacity(load_tables(spark, tables_dir))


def classroom_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per classroom: distinct enrolled members of any role against capacity."""
    return integrity.classroom_occupancy(load_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, key_name, key_value, rows) for declared unique keys held by two or more rows."""
    return integrity.check_unique(load_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, column_name, id, rows) for non-null references to a missing row."""
    return integrity.check_foreign_keys(load_tables(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, column_name, rule, rows) counting rows that break each column domain rule."""
    return integrity.check_domains(load_tables(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(check_name, table_name, findings): the number of violation rows per check and table."""
    return integrity.integrity_audit(load_tables(spark, tables_dir))


def load_school_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, rows_read, rows_written, rows_quarantined) for the eleven school tables."""
    return integrity.load_school_tables(load_tables(spark, tables_dir))


def delete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-up of deactivated accounts: try to delete every user whose ``active`` flag is false."""
    t = load_tables(spark, tables_dir)
    return integrity.delete_users(t, t.users.filter(~F.col("active")).select("user_id"))


# Streams: each run consumes what the source holds now into a fresh folder under the checkpoint folder.

def _stream_folder(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def stream_request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the request log as a stream into typed records, route tables and a quarantine; returns the records."""
    out = _stream_folder(spark, "request-ingest")
    stream_requests.ingest_requests(spark, tables_dir, out)
    return stream_requests.ingested_requests(spark, out)


def stream_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admit join requests as a stream; returns each admitted (session, user) pair with its join time."""
    out = _stream_folder(spark, "join-stream")
    stream_joins_ops.admit_join_stream(spark, tables_dir, out)
    return stream_joins_ops.current_joins(spark, tables_dir, out)


def stream_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record cancel requests as a stream; returns each newly cancelled (session, user) pair with its time."""
    out = _stream_folder(spark, "cancel-stream")
    stream_joins_ops.record_cancellation_stream(spark, tables_dir, out)
    return stream_joins_ops.current_cancellations(spark, out)


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ten-minute session tick over classbook.streamFrom..streamTo; returns the sessions it created."""
    out = _stream_folder(spark, "session-stream")
    stream_sessions_ops.keep_sessions_current(spark, tables_dir, out, config.conf_date(spark, "classbook.streamFrom"),
                                              config.conf_date(spark, "classbook.streamTo"))
    return stream_sessions_ops.created_sessions(spark, out)


# Page documents

def roster_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admin, manager and parent: their student and teacher rosters as JSON documents, page by page."""
    return documents.roster_document(load_tables(spark, tables_dir))


def booking_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewer the bookable rooms and the credit balance, and once for all who teaches which subject when; paged."""
    return documents.booking_options(load_tables(spark, tables_dir))


def home_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: the day's agenda (paged) with the counting-period statistics and a JSON document."""
    return documents.home_dashboard(load_tables(spark, tables_dir), config.as_of(spark))


def link_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent links requested by the accepted student sign-ups, checked for roles and repeats."""
    t, rows = apply.student_signups(load_tables(spark, tables_dir))
    return onboarding.link_parents(t, rows.select("request_id", "parent_id", "student_id"))


def enroll_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-room seats requested by the accepted group student sign-ups, in request order within capacity."""
    t, rows = apply.student_signups(load_tables(spark, tables_dir))
    return onboarding.enroll_students(t, rows.filter(F.col("classroom_id").isNotNull())
                                      .select("request_id", "classroom_id", "student_id"))


def assign_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """teacher_subjects rows of accepted teacher sign-ups: distinct upper-cased subjects under one manager."""
    return onboarding.assign_subjects(load_tables(spark, tables_dir))


def availability_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking page's subject tree, one row per (subject, teacher) with free times grouped by weekday."""
    return documents.availability_tree(load_tables(spark, tables_dir))
