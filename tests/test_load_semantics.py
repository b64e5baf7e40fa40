"""Load semantics: first school kept, deletes not propagated, incremental gaps, properties.

Scenario changes are made up for the tests.
"""

import contextlib
import datetime as dt
import decimal
import io
import tempfile

from pyspark.sql import functions as F
from aulametrics.operators.enrollments import current_enrollments
from aulametrics.operators.extract import enrollment_extract, resolve_keys
from aulametrics.operators.quality import check_star_references
from aulametrics.plans import warehouse as W
from aulametrics.plans.store import Warehouse, read_star
from aulametrics.sources.tables import load_rows
from tests.fixtures import T0, edge_rows, make_ops

AS_OF = dt.datetime(2026, 2, 1)


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def facts_of(spark, path):
    return W.star_facts(read_star(spark, path))


def test_fact_keeps_first_school_and_takes_new_band(spark):
    wh = fresh(spark)
    W.full_refresh(spark, make_ops(spark), wh)
    rows = edge_rows()
    rows["persons"] = [(p, n, ph, 3 if p == 1 else s) for p, n, ph, s in rows["persons"]]
    rows["students"] = [(p, no, 16 if p == 1 else a) for p, no, a in rows["students"]]
    f = facts_of(spark, W.full_refresh(spark, make_ops(spark, rows), wh))
    r = f.filter("student_id = 1").first()
    assert (r.school_name, r.age_band) == ("Alpha", "16-18")


def test_resolved_plus_unresolved_is_the_extract(spark, sf001):
    from aulametrics.jobs.common import ops_of, warehouse_tables
    ops = ops_of(spark, sf001)
    extract = enrollment_extract(current_enrollments(ops["enrollments"]), ops["students"],
                                 ops["persons"], ops["schools"])
    resolved = resolve_keys(extract, warehouse_tables(spark, sf001))
    ok = resolved.filter(F.size("missing") == 0).count()
    bad = resolved.filter(F.size("missing") > 0).count()
    assert ok + bad == extract.count()
    tables = warehouse_tables(spark, sf001)
    assert tables["fact_performance"].count() == ok
    assert check_star_references(tables).count() == 0


def test_load_rows_applies_defaults_and_keeps_explicit_nulls(spark):
    df = spark.createDataFrame([(1, 2, 3, None)], "student_id long, subject_id long, "
                               "semester_level int, partial_1 decimal(4,2)")
    row = load_rows(df, "enrollments", T0).first()
    assert row.enrolled_on == T0.date() and row.partial_2 == decimal.Decimal("0.00")
    assert row.partial_1 is None and row.completed_on is None
