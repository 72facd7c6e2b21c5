"""Restated means, repaired keys, delivery histories, endpoint reports and regional heat events."""

import datetime as dt

import pytest
from galecast.plans import corrections, corrections_sql, evaluation, evaluation_sql, logistics, logistics_sql
from galecast.workspace import read_input
from tests.conftest import assert_same_rows

JOBS = [
    (corrections.restated_monthly_averages, corrections_sql.RESTATED_MONTHLY_AVERAGES_SQL),
    (corrections.repair_weather_keys, corrections_sql.REPAIR_WEATHER_KEYS_SQL),
    (logistics.delivery_status_history, logistics_sql.DELIVERY_STATUS_HISTORY_SQL),
    (evaluation.model_endpoint_report, evaluation_sql.MODEL_ENDPOINT_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, test_data, job, sql, folder):
    assert_same_rows(job(spark, f"{test_data}/{folder}"), f"{test_data}/{folder}", sql)


def test_late_exports_correct_the_stored_history(spark, test_data, tmp_path):
    exports = read_input(spark, f"{test_data}/odd", "delivery_raw")
    for part in (1, 0, 1):  # arrivals in any order, one of them twice
        folder = tmp_path / str(part)
        exports.where(f"pmod(xxhash64(exported_at, status), 2) = {part}").write.mode("overwrite").parquet(f"{folder}/delivery_raw.parquet")
        history = logistics.delivery_status_history(spark, str(folder), "periods_of_arrivals")
    assert_same_rows(history, f"{test_data}/odd", logistics_sql.DELIVERY_STATUS_HISTORY_SQL)


def events_by_hand(hot: dict, near: set) -> set:
    """Events of hot days {(code, day): peak} found by walking from day to day."""
    left, found = set(hot), set()
    while left:
        queue, event = [left.pop()], []
        while queue:
            code, day = queue.pop()
            event.append((day, code))
            around = [(code, day + dt.timedelta(1)), (code, day - dt.timedelta(1))] + [(b, day) for a, b in near if a == code]
            for node in around:
                if node in left:
                    left.remove(node)
                    queue.append(node)
        peaks = [hot[code, day] for day, code in event if hot[code, day] is not None]
        found.add((*min(event), max(event)[0], len({code for _, code in event}), len(event), round(max(peaks), 6) if peaks else None))
    return found


def as_set(events) -> set:
    return {(r.start_date, r.first_postal_code, r.end_date, r.postal_codes, r.hot_days, r.peak_c and round(r.peak_c, 6)) for r in events.collect()}
