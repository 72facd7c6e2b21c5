"""The monthly table over time: upserted batches, history, version zero and CSV export."""

from __future__ import annotations

import datetime as dt

import pytest

from galecast.plans import monthly, monthly_sql, weather_sql
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_changes_matches_sql(spark, test_data, folder):
    data_dir = f"{test_data}/{folder}"
    assert_same_rows(monthly.apply_monthly_changes(spark, data_dir), data_dir, monthly_sql.APPLY_MONTHLY_CHANGES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_counts(spark, test_data, folder):
    data_dir = f"{test_data}/{folder}"
    hist = monthly.monthly_table_history(spark, data_dir)
    assert_same_rows(hist.select("version", "operation", "batch_id", "row_count"), data_dir, monthly_sql.MONTHLY_HISTORY_COUNTS_SQL)
    stamps = [r["written_at"] for r in hist.orderBy("version").collect()]
    assert stamps == sorted(stamps)


@pytest.mark.parametrize("job", [monthly.monthly_version_zero, monthly.export_monthly_csv], ids=["version_zero", "export_csv"])
def test_equals_curated_table(spark, test_data, job):
    data_dir = f"{test_data}/odd"
    assert_same_rows(job(spark, data_dir), data_dir, weather_sql.CURATE_MONTHLY_AVERAGES_SQL)
