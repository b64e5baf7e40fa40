"""Dashboard jobs against independent DuckDB statements of the same rules."""

import pytest

from aulametrics.jobs import dashboard as D
from tests.compare import assert_same_rows

CASES = [
    ("kpis", D.KPIS_SQL), ("kpis_yoy", D.KPIS_YOY_SQL), ("at_risk", D.AT_RISK_SQL),
    ("grade_funnel", D.GRADE_FUNNEL_SQL), ("pass_rate_by_region", D.PASS_RATE_BY_REGION_SQL),
    ("top_schools", D.TOP_SCHOOLS_SQL), ("critical_subjects", D.CRITICAL_SUBJECTS_SQL),
    ("geo_drilldown", D.GEO_DRILLDOWN_SQL), ("pass_rate_by_age", D.PASS_RATE_BY_AGE_SQL),
    ("filter_options", D.FILTER_OPTIONS_SQL), ("kpi_cards", D.KPI_CARDS_SQL),
    ("kpis_all_slices", D.KPIS_ALL_SLICES_SQL),
    ("kpis_by_year_region", D.KPIS_BY_YEAR_REGION_SQL),
    ("critical_subjects_per_school", D.CRITICAL_SUBJECTS_PER_SCHOOL_SQL),
    ("top_schools_per_region", D.TOP_SCHOOLS_PER_REGION_SQL),
    ("at_risk_roster", D.AT_RISK_ROSTER_SQL),
    ("subject_grade_trend", D.SUBJECT_GRADE_TREND_SQL),
    ("teacher_pass_rates", D.TEACHER_PASS_RATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    df = getattr(D, name)(spark, sf001)
    assert_same_rows(df, duck, sql)
