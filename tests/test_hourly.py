import pytest

from feederlens.plans import hourly as H
from feederlens.plans import hourly_sql as Q
from tests.oracle import assert_matches

CASES = [
    (H.resample_hourly, Q.RESAMPLE_HOURLY_SQL, ["meter", "hour_ts"]),
    (H.fill_hour_gaps, Q.FILL_HOUR_GAPS_SQL, ["meter", "t"]),
    (H.hourly_total_load, Q.HOURLY_TOTAL_LOAD_SQL, ["t"]),
    (H.congestion_threshold, Q.CONGESTION_THRESHOLD_SQL, ["n_hours"]),
    (H.congestion_hours, Q.CONGESTION_HOURS_SQL, ["t"]),
    (H.threshold_summary, Q.THRESHOLD_SUMMARY_SQL, ["percentile"]),
    (H.load_summary, Q.LOAD_SUMMARY_SQL, ["n_meters"]),
    (H.zero_load_hours, Q.ZERO_LOAD_HOURS_SQL, ["t"]),
    (H.peak_hours_top_k, Q.PEAK_HOURS_TOP_K_SQL, ["rank"]),
    (H.congestion_episodes, Q.CONGESTION_EPISODES_SQL, ["start_ts"]),
    (H.per_meter_labels, Q.PER_METER_LABELS_SQL, ["meter", "t"]),
    (H.peak_quantile_labels, Q.PEAK_QUANTILE_LABELS_SQL, ["meter", "t"]),
    (H.missing_report, Q.MISSING_REPORT_SQL, ["raw_rows"]),
    (H.meter_coverage_report, Q.METER_COVERAGE_REPORT_SQL, ["meter"]),
    (H.late_arrival_report, Q.LATE_ARRIVAL_REPORT_SQL, ["day"]),
]


@pytest.mark.parametrize("plan,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_plan_matches_oracle(spark, request, which, plan, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches(plan(spark, base), base, sql, keys)
