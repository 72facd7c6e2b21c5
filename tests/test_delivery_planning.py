"""Next safe days, monthly risk by package type, and outcomes of risky deliveries."""

import datetime as dt

import pytest
from galecast.plans import evaluation, evaluation_sql, logistics, logistics_sql
from tests.conftest import assert_same_rows
from tests.test_plans import _plan

JOBS = [
    (logistics.reschedule_at_risk, logistics_sql.RESCHEDULE_AT_RISK_SQL),
    (logistics.package_month_risk, logistics_sql.PACKAGE_MONTH_RISK_SQL),
    (logistics.delivery_weather_outcomes, logistics_sql.DELIVERY_WEATHER_OUTCOMES_SQL),
    (evaluation.compare_prompt_versions, evaluation_sql.COMPARE_PROMPT_VERSIONS_SQL),
    (evaluation.judge_label_agreement, evaluation_sql.JUDGE_LABEL_AGREEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, test_data, job, sql, folder):
    assert_same_rows(job(spark, f"{test_data}/{folder}"), f"{test_data}/{folder}", sql)


def test_weather_is_not_repeated_for_package_types(spark, sf_tiny):
    plan = _plan(logistics.package_month_risk(spark, sf_tiny))
    assert "Join" not in plan and "CartesianProduct" not in plan
    assert plan.index("Generate") < plan.index("Aggregate"), "types are told apart after the aggregation"
