"""Dashboard semantics on the hand-checked seven-student fixture."""

import decimal
import tempfile

import pytest

from aulametrics.operators import analytics as A
from aulametrics.plans import warehouse as W
from aulametrics.plans.store import Warehouse, read_star
from tests.fixtures import make_ops

Dec = decimal.Decimal


@pytest.fixture(scope="module")
def star(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    path = W.full_refresh(spark, make_ops(spark), wh)
    return read_star(spark, path)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_headline_figures_per_year(star):
    view = W.star_view(star, with_student=False)
    expected = {None: (6, "4.98", "57.1", 2, (0, "0.00", "0.0")),
                2024: (3, "6.22", "66.7", 1, (3, "6.22", "66.7")),
                2025: (4, "4.04", "50.0", 1, (1, "-2.18", "-16.7")),
                2026: (0, None, None, 0, (-4, "-4.04", "-50.0"))}
    for year, (students, mean, rate, risk, diffs) in expected.items():
        k = one(A.kpis_yoy(view, year))
        assert k.students == students
        assert k.mean_final == (Dec(mean) if mean else None)
        assert k.pass_rate == (Dec(rate) if rate else None)
        assert (k.students_diff, k.mean_diff, k.rate_diff) == (
            diffs[0], Dec(diffs[1]), Dec(diffs[2]))
        assert one(A.at_risk(A.slice_facts(view, year))).at_risk == risk


def test_funnel_and_rankings(star):
    view = W.star_view(star, with_student=False)
    f = one(A.grade_funnel(view))
    assert (f.mean_p1, f.mean_p2, f.mean_p3, f.mean_final) == (
        Dec("5.86"), Dec("4.71"), Dec("6.93"), Dec("4.98"))
    regions = [(r.region_name, r.pass_rate) for r in
               A.pass_rate_by_region(view).orderBy("position").collect()]
    assert regions == [("North", Dec("80.0")), ("South", Dec("0.0"))]
    north = [(r.school_name, r.pass_rate) for r in
             A.top_schools(A.slice_facts(view, region="north")).orderBy("position").collect()]
    assert north == [("Beta", Dec("100.0")), ("Alpha", Dec("66.7"))]
    subjects = [(r.subject_name, r.fail_rate) for r in
                A.critical_subjects(view).orderBy("position").collect()]
    assert subjects == [("Física", Dec("50.0")), ("Álgebra", Dec("33.3"))]
    ages = [(r.age_band, r.pass_rate) for r in
            A.pass_rate_by_age(view, star["dim_student"]).orderBy("position").collect()]
    assert ages == [("Mayor de 21", Dec("100.0")), ("Menor de 16", Dec("100.0")),
                    ("16-18", Dec("66.7")), ("19-21", Dec("0.0"))]


def test_school_filter_overrides_region(star):
    view = W.star_view(star, with_student=False)
    assert A.slice_facts(view, region="South", school="ALPHA").count() == 3


def test_filter_options_and_counts(star):
    opts = A.filter_options(star["dim_date"], star["dim_location"])
    years = [r.value for r in opts.filter("kind = 'year'").orderBy("position").collect()]
    assert years == ["2026", "2025", "2024"]
    schools = [r.value for r in opts.filter("kind = 'school'").collect()]
    assert "Omega" in schools
    counts = {t: star[t].count() for t in
              ["dim_student", "dim_location", "dim_subject", "dim_date", "fact_performance"]}
    assert counts == {"dim_student": 7, "dim_location": 4, "dim_subject": 4, "dim_date": 6,
                      "fact_performance": 7}


def test_null_partial_loads_as_zero_final(star):
    f = star["fact_performance"].join(star["dim_student"], "student_sk").filter(
        "student_id = 5").collect()
    assert f[0].final_grade == Dec("0.00") and f[0].partial_2 == Dec("0.00")


def test_rerun_is_idempotent_and_keys_stable(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ops = make_ops(spark)
    first = read_star(spark, W.full_refresh(spark, ops, wh))
    second = read_star(spark, W.full_refresh(spark, ops, wh))
    for t in ["dim_student", "dim_location", "dim_subject", "dim_date", "fact_performance"]:
        assert first[t].exceptAll(second[t]).count() == 0
        assert second[t].exceptAll(first[t]).count() == 0


def test_headline_matches_separate_panels(star):
    view = W.star_view(star, with_student=False, with_dates=False)
    for year in [None, 2024, 2025, 2026]:
        h = one(A.headline(view, year))
        k = one(A.kpis_yoy(view, year))
        sliced = A.slice_facts(view, year)
        r = one(A.at_risk(sliced))
        f = one(A.grade_funnel(sliced))
        assert tuple(h)[:6] == tuple(k)
        assert (h.at_risk, h.status) == (r.at_risk, r.status)
        assert (h.mean_p1, h.mean_p2, h.mean_p3) == (f.mean_p1, f.mean_p2, f.mean_p3)


def test_dashboard_document(star):
    import json

    from aulametrics.plans.dashboard import dashboard
    doc = json.loads(one(dashboard(star, 2025)).json)
    assert doc["kpi"]["alumnos"] == "4" and doc["kpi"]["promedio"] == "4.04"
    assert doc["kpi"]["aprobacion"] == "50.0%" and doc["kpi"]["alumnos_dif"] == 1
    assert doc["insight"] == {"at_risk": 1, "status": "alert"}
    assert doc["geo_nivel"] == "region"
    assert [g["nombre"] for g in doc["geografia"]] == ["North", "South"]
    assert len(doc["materias"]) <= 5 and set(doc["embudo"]) == {"p1", "p2", "p3", "final"}
    school = json.loads(one(dashboard(star, None, school="beta")).json)
    assert school["geo_nivel"] == "escuela" and school["geografia"][0]["nombre"] == "Beta"
