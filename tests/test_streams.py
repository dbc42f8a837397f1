"""Streams end equal to the batch operators across several micro-batches and a stop and restart."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from classbook.operators import joins
from classbook.plans import apply
from classbook.sources.additions import added_rows
from classbook.sources.requests import request_records
from classbook.sources.tables import SCHEMAS, load_tables, table_path
from classbook.streaming import joins as stream_joins
from classbook.streaming import requests as stream_requests
from classbook.streaming import sessions as stream_sessions

from school import d, request, sf_dir, ts, user

import datetime as dt


@pytest.fixture(scope="module")
def staged(spark):
    """The sf0.01 tables with the request log split into files that arrive in two waves."""
    src = sf_dir("sf0.01")
    base = tempfile.mkdtemp(prefix="classbook-streams-")
    t = load_tables(spark, src)
    for name in SCHEMAS:
        if name != "api_requests":
            t[name].write.parquet(table_path(base, name))
    log = t.api_requests.withColumn("part", F.pmod(F.col("request_id"), F.lit(4)))
    parts = []
    for k in range(4):
        folder = os.path.join(base, f"wave{k}")
        log.filter(F.col("part") == k).drop("part").coalesce(1).write.parquet(folder)
        parts.append(next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")))
    os.makedirs(table_path(base, "api_requests"))
    return base, parts


def _arrive(base, parts, which):
    for k in which:
        os.link(parts[k], os.path.join(table_path(base, "api_requests"), f"part-{k}.parquet"))


def test_streams_survive_restart_and_match_batch(spark, staged):
    base, parts = staged
    out = tempfile.mkdtemp(prefix="classbook-out-")
    ingest, joined, cancelled = (os.path.join(out, n) for n in ("ingest", "joins", "cancels"))
    _arrive(base, parts, [0, 1])
    stream_requests.ingest_requests(spark, base, ingest, max_files_per_trigger=1)
    stream_joins.admit_join_stream(spark, base, joined, max_files_per_trigger=1)
    stream_joins.record_cancellation_stream(spark, base, cancelled, max_files_per_trigger=1)
    _arrive(base, parts, [2, 3])
    stream_requests.ingest_requests(spark, base, ingest, max_files_per_trigger=1)
    stream_joins.admit_join_stream(spark, base, joined, max_files_per_trigger=1)
    stream_joins.record_cancellation_stream(spark, base, cancelled, max_files_per_trigger=1)
    stored = stream_requests.stored_records(spark, os.path.join(ingest, "records"))
    past = stream_requests.earlier_records(spark, os.path.join(ingest, "records"), spark.createDataFrame([(5,)], "request_id long"), 99)
    assert past.count() == stored.filter("id_range = 0").count() and "id_range" in past._jdf.queryExecution().executedPlan().toString()
    # A rerun with nothing new adds nothing.
    stream_requests.ingest_requests(spark, base, ingest, max_files_per_trigger=1)

    t = load_tables(spark, base)
    expected = {tuple(r) for r in request_records(t.api_requests).collect()}
    got = stream_requests.ingested_requests(spark, ingest).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected

    batch = joins.admit_joins(t).filter("accepted").select("session_id", "user_id", "joined_at").distinct()
    assert {tuple(r) for r in stream_joins.current_joins(spark, base, joined).collect()} == \
        {tuple(r) for r in batch.collect()}

    accepted = joins.new_cancellation_rows(t).select("session_id", "user_id", "cancelled_at")
    assert {tuple(r) for r in stream_joins.current_cancellations(spark, cancelled).collect()} == \
        {tuple(r) for r in accepted.collect()}


def test_appended_joins_are_new_pairs_with_roles(spark, staged):
    base, parts = staged
    out = tempfile.mkdtemp(prefix="classbook-out-")
    _arrive(base, parts, [k for k in range(4) if not os.path.exists(
        os.path.join(table_path(base, "api_requests"), f"part-{k}.parquet"))])
    stream_joins.admit_join_stream(spark, base, out)
    rows = added_rows(spark, stream_joins.default_additions(out), "class_joins")
    t = load_tables(spark, base)
    assert rows.join(t.class_joins, ["session_id", "user_id"], "left_semi").count() == 0
    assert rows.filter(F.col("role").isNull()).count() == 0
    new = stream_joins.current_joins(spark, base, out).join(t.class_joins, ["session_id", "user_id"], "left_anti")
    assert {tuple(r) for r in rows.select(*new.columns).collect()} == {tuple(r) for r in new.collect()}


def _small_tables(spark, base, **rows):
    """Tables in folders that a test can add files to."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(table_path(base, name))


def test_requests_wait_for_their_session_and_user(spark, tmp_path):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    early = [request(i, route, '{"sessionID": %d}' % session, actor=actor, at=f"2026-12-14 {at}")
             for i, (route, session, actor, at) in enumerate([
                 ("/portal/join", 9, 3, "10:05:00"), ("/portal/join", 9, 4, "10:06:00"), ("/portal/join", 8, 3, "10:07:00"),
                 ("/portal/cancel", 9, 3, "10:08:00"), ("/portal/cancel", 9, 3, "10:09:00")])]
    _small_tables(spark, base, users=[user(3, "STUDENT")], api_requests=early)
    runs = ((stream_joins.admit_join_stream, "joins"), (stream_joins.record_cancellation_stream, "cancels"))
    for run, name in runs:
        run(spark, base, f"{out}/{name}")
    assert stream_joins.current_joins(spark, base, f"{out}/joins").count() == 0
    assert {r.request_id for r in stream_joins.waiting_requests(spark, f"{out}/joins").collect()} == {0, 1, 2}

    def add(name, *rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(table_path(base, name))

    add("class_sessions", (9, 5, None, 2, 7, d("2026-12-14"), 36000))
    add("api_requests", request(10, "/portal/join", '{"sessionID": 9}', actor=3, at="2026-12-14 10:04:00"))
    for run, name in runs:
        run(spark, base, f"{out}/{name}")
    assert [tuple(r) for r in stream_joins.current_joins(spark, base, f"{out}/joins").collect()] == [(9, 3, ts("2026-12-14 10:04:00"))]
    assert [tuple(r) for r in stream_joins.current_cancellations(spark, f"{out}/cancels").collect()] == [(9, 3, ts("2026-12-14 10:08:00"))]
    add("users", user(4, "STUDENT"))
    for _ in range(2):
        stream_joins.admit_join_stream(spark, base, f"{out}/joins")
    rows = added_rows(spark, f"{out}/joins/tables", "class_joins").orderBy("user_id").collect()
    assert [(r.session_id, r.user_id, r.joined_at) for r in rows] == [(9, 3, ts("2026-12-14 10:04:00")), (9, 4, ts("2026-12-14 10:06:00"))]
    assert [r.request_id for r in stream_joins.waiting_requests(spark, f"{out}/joins").collect()] == [2]


def test_a_slot_booked_during_the_day_gets_its_session_once(spark, tmp_path):
    base, out, monday = str(tmp_path / "in"), str(tmp_path / "out"), dt.date(2026, 12, 14)

    def slot(slot_id, time_s):
        return (slot_id, "Maths", 0, None, time_s, None, 5, 2, True)

    def sessions():
        return sorted(r.slot_id for r in stream_sessions.created_sessions(spark, out).collect())

    def wait_for(slots):
        deadline = time.time() + 60
        while sessions() != slots and query.isActive and time.time() < deadline:
            time.sleep(0.5)
        assert sessions() == slots

    _small_tables(spark, base, timetable=[slot(1, 36000)], classrooms=[(5, "r", 10, 1, "GENERAL", 0)])
    query = stream_sessions.start_session_job(spark, base, out, f"{out}/_checkpoint", every="3 seconds", today=lambda: monday)
    try:
        wait_for([1])
        spark.createDataFrame([slot(2, 39600)], SCHEMAS["timetable"]).write.mode("append").parquet(table_path(base, "timetable"))
        wait_for([1, 2])
        ticks = query.lastProgress["batchId"]
        while query.isActive and query.lastProgress["batchId"] < ticks + 2:
            time.sleep(0.5)
    finally:
        query.stop()
    assert query.exception() is None and sessions() == [1, 2]
    assert spark.read.parquet(f"{out}/class_sessions.parquet").count() == 2


def test_route_tables_hold_each_routes_fields(spark):
    from classbook.sources import requests as R

    out = tempfile.mkdtemp(prefix="classbook-routes-")
    t = load_tables(spark, sf_dir("sf0.01"))
    R.write_route_tables(t.api_requests, os.path.join(out, "routes"), os.path.join(out, "quarantine"))
    records = request_records(t.api_requests)
    for route in R.ROUTE_FIELDS:
        table = R.route_table(spark, os.path.join(out, "routes"), route)
        assert table.columns[3:] == [R.snake(n) for n, _ in R.ROUTE_FIELDS[route]]
        assert table.count() == records.filter((F.col("route") == route) & F.col("is_object")).count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == records.filter("NOT is_object").count()


def test_a_folder_named_by_uri_streams_every_row(spark, tmp_path):
    from classbook.sources.tables import SCHEMAS
    from classbook.streaming.common import run_available, table_stream

    rows = spark.createDataFrame([(i, "/portal/join", 1, None, "{}") for i in range(7)], SCHEMAS["api_requests"])
    rows.repartition(2).write.parquet(str(tmp_path / "api_requests.parquet"))
    for base in (str(tmp_path), f"file://{tmp_path}"):
        seen = []
        run_available(table_stream(spark, base, "api_requests"), lambda df, _: seen.append(df.count()), f"{tmp_path}/{len(base)}")
        assert sum(seen) == 7


def test_sessions_of_later_days_and_jobs_get_ids_of_their_own(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    slots = [((1 << 60) + day, "Maths", day, None, 36000, None, 1, 3, True) for day in range(3)]
    rows = {"timetable": slots, "classrooms": [(1, "Room", 5, 2, "GENERAL", None)],
            "class_sessions": [(70, 1, None, 3, 5, d("2026-10-01"), 36000)]}
    for name, held in rows.items():
        spark.createDataFrame(held, SCHEMAS[name]).write.parquet(table_path(base, name))
    stream_sessions.keep_sessions_current(spark, base, out, d("2026-10-05"), d("2026-10-06"))
    apply.apply_daily_sessions(spark, base, out, d("2026-10-07"))
    rows = added_rows(spark, out, "class_sessions").select("class_date", "session_id").orderBy("class_date").collect()
    assert [tuple(r) for r in rows] == [(d("2026-10-05"), 71), (d("2026-10-06"), 72), (d("2026-10-07"), 73)]
