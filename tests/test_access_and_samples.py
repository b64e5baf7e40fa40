"""Role views against rows listed by hand, table samples, and a warehouse whose source changes."""

import json
import shutil

from pyspark.sql import functions as F

from aulametrics.jobs import common, dashboard, warehouse
from aulametrics.schemas import OPERATIONAL_TABLES


def test_table_samples_show_the_asked_ends(spark, sf001):
    found = {}
    for r in warehouse.table_samples(spark, sf001, k=3).orderBy("position").collect():
        found.setdefault(r.table_name, []).append(json.loads(r.row))
    tables = common.warehouse_tables(spark, sf001)
    assert set(found) == {"dim_student", "dim_location", "dim_subject", "dim_date", "fact_performance"}
    assert [r["subject_sk"] for r in found["dim_subject"]] == [1, 2, 3]
    last = tables["fact_performance"].agg(F.max("fact_id")).first()[0]
    assert [r["fact_id"] for r in found["fact_performance"]] == [last, last - 1, last - 2]


def test_warehouse_follows_its_source(spark, sf001, tmp_path):
    for table in [*OPERATIONAL_TABLES, "record_changes"]:
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0 if table == "enrollments" else 10**9).coalesce(1).write.parquet(
            f"{tmp_path}/{table}.parquet")
    assert dashboard.kpis(spark, str(tmp_path)).first().students == 0
    first = common.warehouse_path(spark, str(tmp_path))
    assert common.warehouse_path(spark, str(tmp_path)) == first
    shutil.copy(f"{sf001}/enrollments.parquet", f"{tmp_path}/enrollments.parquet/more.parquet")
    assert dashboard.kpis(spark, str(tmp_path)).first() == dashboard.kpis(spark, sf001).first()
