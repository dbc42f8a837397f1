"""Writers: the new table versions keep every rule, and rerunning a job on its own output adds nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from classbook.operators import integrity, stats
from classbook.plans import apply, config
from classbook.sources.additions import with_additions
from classbook.sources.tables import load_tables

from school import sf_dir

DAY = dt.date(2026, 11, 26)


@pytest.fixture(scope="module")
def source():
    return sf_dir("sf0.01")


def _out():
    return tempfile.mkdtemp(prefix="classbook-apply-")


def _merged(spark, source, out, *names):
    t = load_tables(spark, source)
    written = load_tables(spark, out)
    return t.with_frames(**{n: written[n] for n in names})


def _violations(t, check, table):
    return {tuple(r) for r in integrity.CHECKS[check](t).filter(F.col("table_name") == table).collect()}


def test_joins_keep_one_row_per_pair(spark, source):
    out = _out()
    decided = apply.apply_joins(spark, source, out)
    t = with_additions(load_tables(spark, source), out)
    stored = load_tables(spark, source).class_joins
    assert t.class_joins.count() >= stored.count()
    before = _violations(load_tables(spark, source), "check_unique", "class_joins")
    assert _violations(t, "check_unique", "class_joins") == before
    admitted = decided.filter("accepted").select("session_id", "user_id").distinct()
    assert admitted.join(t.class_joins, ["session_id", "user_id"], "left_anti").count() == 0


def test_bookings_keep_slot_keys_unique_and_credits_non_negative(spark, source):
    out = _out()
    decided = apply.apply_bookings(spark, source, out)
    t = _merged(spark, source, out, "timetable", "billing_accounts")
    before = _violations(load_tables(spark, source), "check_unique", "timetable")
    assert _violations(t, "check_unique", "timetable") == before
    accepted = decided.filter("accepted").count()
    assert t.timetable.count() == load_tables(spark, source).timetable.count() + accepted
    old = load_tables(spark, source).billing_accounts.filter("kind = 'SUPPORT_CREDITS' AND credits >= 0").count()
    assert t.billing_accounts.filter("kind = 'SUPPORT_CREDITS' AND credits >= 0").count() == old


def test_onboarding_keeps_usernames_and_roles_clean(spark, source):
    out = _out()
    decisions = apply.apply_onboarding(spark, source, out)
    names = ("users", "parent_links", "classrooms", "enrollments", "billing_accounts", "teacher_subjects",
             "working_hours")
    t = _merged(spark, source, out, *names)
    base = load_tables(spark, source)
    for table in ("users", "classrooms", "billing_accounts", "enrollments"):
        assert _violations(t, "check_unique", table) == _violations(base, "check_unique", table)
    assert _violations(t, "check_roles", "parent_links") == _violations(base, "check_roles", "parent_links")
    accepted = sum(decisions[k].filter("accepted").count() for k in
                   ("register_users", "onboard_support_students", "onboard_general_students", "onboard_teachers"))
    assert t.users.count() == base.users.count() + accepted
    assert integrity.check_capacity(t).count() == integrity.check_capacity(base).count()
    rejects = spark.read.parquet(f"{out}/signup_rejects.parquet")
    assert rejects.filter("reason is null").isEmpty()
    assert rejects.count() == sum(d.filter("not accepted").count() for d in decisions.values())


def test_payroll_pays_each_class_once(spark, source):
    out = _out()
    due = {r.teacher_id: r for r in apply.apply_payroll(spark, source, out).collect()}
    assert any(r.amount for r in due.values())
    old, t = load_tables(spark, source), _merged(spark, source, out, "billing_accounts")
    again = stats.teacher_payroll(t, config.as_of(spark)).collect()
    assert len(again) == len(due) and not any(r.amount for r in again)
    changed = t.billing_accounts.exceptAll(old.billing_accounts)
    assert changed.count() == sum(bool(r.amount) for r in due.values())
    assert t.billing_accounts.count() == old.billing_accounts.count()


def test_the_written_audit_holds_every_check(spark, source):
    out = _out()
    summary = {(r.check_name, r.table_name): r.findings for r in apply.apply_integrity_audit(spark, source, out).collect()}
    t, counted = load_tables(spark, source), {}
    for name, check in integrity.CHECKS.items():
        written, fresh = spark.read.parquet(f"{out}/{name}"), check(t)
        assert written.columns == fresh.columns
        rows = [tuple(r) for r in fresh.collect()]
        assert sorted(map(repr, map(tuple, written.collect()))) == sorted(map(repr, rows))
        for row in rows:
            key = (name, "classrooms" if name == "check_capacity" else row[0])
            counted[key] = counted.get(key, 0) + 1
    assert summary == counted


def test_deletions_remove_only_deletable_users(spark, source):
    out = _out()
    base = load_tables(spark, source)
    ids = base.users.filter("NOT active").select("user_id")
    decided = apply.apply_deletions(spark, source, out, ids)
    t = _merged(spark, source, out, "users", "working_hours")
    gone = decided.filter("deleted").count()
    assert t.users.count() == base.users.count() - gone
    assert t.users.join(decided.filter("NOT deleted").select("user_id"), "user_id", "left_semi").count() == \
        decided.filter("NOT deleted AND reason = 'referenced'").count()


def test_school_load_writes_what_the_summary_counts(spark, source):
    out = _out()
    summary = {r.table_name: r for r in apply.apply_school_load(spark, source, out).collect()}
    written = load_tables(spark, out)
    for name, row in summary.items():
        assert written[name].count() == row.rows_written
    quarantine = spark.read.parquet(f"{out}/quarantine").groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in quarantine} == \
        {n: r.rows_quarantined for n, r in summary.items() if r.rows_quarantined}


def test_debits_lower_each_balance_by_its_charged_bookings(spark, source):
    out = _out()
    charged = apply.apply_debits(spark, source, out).filter("charged").groupBy("parent_id").count().collect()
    kind = F.col("kind") == "SUPPORT_CREDITS"
    before = {r.holder_id: r.credits for r in load_tables(spark, source).billing_accounts.filter(kind).collect()}
    after = {r.holder_id: r.credits for r in load_tables(spark, out).billing_accounts.filter(kind).collect()}
    assert charged
    for parent, count in charged:
        before[parent] -= count
    assert after == before
