"""Plan shape: no Python in any query plan, and filters and column pruning reach the Parquet scans."""

import contextlib
import io
import re

import pytest

from classbook.plans import jobs

from school import sf_dir

BATCH_JOBS = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
              and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__ and not name.startswith("stream_")]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)


def test_day_filter_reaches_the_session_scan(spark):
    text = plan_text(jobs.day_agenda(spark, sf_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[IsNotNull\(class_date\), EqualTo\(class_date,2026-12-14\)\]", text)


def test_route_filter_reaches_the_request_scan(spark):
    text = plan_text(jobs.admit_joins(spark, sf_dir("sf0.001")))
    assert "EqualTo(route,/portal/join)" in text


def test_projection_prunes_the_user_scan(spark):
    text = plan_text(jobs.catalog_lookup(spark, sf_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<user_id:bigint,country:string>"]


def test_daily_job_reads_only_its_date_when_it_looks_for_stored_sessions(spark):
    text = plan_text(jobs.materialize_sessions(spark, sf_dir("sf0.001")))
    scans = [part for part in text.split("\n\n") if "Scan parquet" in part and "class_sessions" in part]
    assert scans and all("GreaterThanOrEqual(class_date,2026-11-26)" in scan or "EqualTo(class_date,2026-11-26)" in scan
                         for scan in scans)


def test_the_audit_reads_each_large_table_once(spark):
    text = plan_text(jobs.integrity_audit(spark, sf_dir("sf0.001")))
    for table in ("class_joins", "cancellations", "billing_accounts", "working_hours"):
        assert len(re.findall(rf"Location: [^\n]*/{table}\.parquet", text)) == 1


@pytest.mark.parametrize("name, copies", [
    ("booking_options", "Generate inline(readers"), ("roster_document", "Generate inline(readers"),
    ("home_dashboard", "Generate inline(readers"), ("attendance_report", "Generate inline(viewers"),
    ("student_roster", "BroadcastNestedLoopJoin"), ("teacher_roster", "BroadcastNestedLoopJoin"),
    ("timetable_view", "BroadcastNestedLoopJoin")])
def test_rows_are_copied_for_admins_in_the_last_step(spark, name, copies):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        getattr(jobs, name)(spark, sf_dir("sf0.001")).explain()
    above, found = [], False
    for line in buffer.getvalue().splitlines():
        if not (node := re.search(r"[A-Z]\w+.*", line)):
            continue
        above = [(depth, text) for depth, text in above if depth < node.start()]
        if node[0].startswith(copies) and not found:
            found = True
            assert not [text for _, text in above if re.match("Exchange|Sort|HashAggregate|Window", text)]
        above.append((node.start(), node[0]))
    assert found


def test_pages_are_built_from_rosters_that_were_found_once(spark):
    text = plan_text(jobs.roster_document(spark, sf_dir("sf0.001")))
    assert "Scan parquet" in text and not re.findall(r"/(?:enrollments|timetable|parent_links)\.parquet", text)
