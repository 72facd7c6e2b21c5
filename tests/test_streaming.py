"""Streaming queries: final state equals the batch answer, and a stop and restart changes nothing."""

from __future__ import annotations

import pytest

from galecast.plans import series_sql, streams, streams_sql
from galecast.streaming import jobs
from galecast.workspace import read_input
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_postal_daily_ingest, series_sql.POSTAL_DAILY_LATEST_SQL),
        (streams.stream_daily_kpis, streams_sql.STREAM_DAILY_KPIS_SQL),
        (streams.stream_heat_alerts, streams_sql.STREAM_HEAT_ALERTS_SQL),
        (streams.stream_delivery_status, streams_sql.STREAM_DELIVERY_STATUS_SQL),
    ],
    ids=["ingest", "kpis", "alerts", "status"],
)
def test_stream_final_state_matches_sql(spark, test_data, job, sql):
    data_dir = f"{test_data}/odd"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_ingest_restart_gives_same_table_and_quarantines_once(spark, test_data, tmp_path):
    data_dir = f"{test_data}/odd"
    raw = read_input(spark, data_dir, "postal_daily_raw")
    source, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    for half in (0, 1):  # the later half arrives after the stream has stopped
        raw.where(f"pmod(xxhash64(source_file, landed_at), 2) = {half}").repartition(2).write.mode("append").parquet(source)
        jobs.ingest_postal_daily_stream(spark, source, raw.schema, out, files_per_batch=1, table="restarted_days")
    history = spark.read.parquet(f"{out}/history").count()
    quarantine = spark.read.parquet(f"{out}/quarantine").count()
    assert history + quarantine == raw.count()
    assert_same_rows(jobs.postal_daily_current(spark, "restarted_days"), data_dir, series_sql.POSTAL_DAILY_LATEST_SQL)


def test_the_curated_table_is_merged_from_the_typed_history(spark, test_data, tmp_path, monkeypatch):
    source, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    raw = read_input(spark, f"{test_data}/odd", "postal_daily_raw")
    raw.write.parquet(source)
    read, read_arrivals = [], jobs.read_arrivals
    monkeypatch.setattr(jobs, "read_arrivals", lambda spark, folder, *more: read.append(folder) or read_arrivals(spark, folder, *more))
    jobs.ingest_postal_daily_stream(spark, source, raw.schema, out, table="days_from_history")
    assert read == [source, f"{out}/history"]
    assert_same_rows(jobs.postal_daily_current(spark, "days_from_history"), f"{test_data}/odd", series_sql.POSTAL_DAILY_LATEST_SQL)


def test_a_day_alerts_once_over_restarts(spark, tmp_path):
    source, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    arrivals = [
        [("1", "2023-07-01", "100", 3, "c"), ("1", "2023-07-01", "95", 2, "b"), ("2", "2023-07-01", "70", 2, "b")],
        [("1", "2023-07-01", "99", 1, "a"), ("2", "2023-07-01", "104", 4, "d"), (None, "2023-07-01", "104", 4, "d")],
        [("2", "2023-07-01", "60", 5, "e")],
    ]
    for rows in arrivals:
        landed = spark.createDataFrame(rows, "POSTAL_CODE string, date string, temperature_avg string, at int, source_file string")
        landed = landed.selectExpr("POSTAL_CODE", "date", "temperature_avg", "timestamp_seconds(at) AS landed_at", "source_file")
        landed.write.mode("append").parquet(source)
        jobs.heat_alerts_stream(spark, source, landed.schema, out)
    raised = jobs.heat_alerts_current(spark, out).selectExpr("postal_code", "temperature_c", "unix_seconds(alerted_at)").collect()
    assert sorted(map(tuple, raised)) == [("1", 35.0, 2), ("2", 40.0, 4)]
