"""Ingestion and modelling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.jobs.common import ops_of, warehouse_tables
from aulametrics.operators.enrollments import current_enrollments
from aulametrics.plans import ingest, risk_model, seed
from aulametrics.plans.warehouse import star_view
from aulametrics.schemas import ENROLLMENT_KEY, GRADES
from aulametrics.session import new_run_dir


def ingest_operational(spark: SparkSession, root: str) -> DataFrame:
    """Conform the raw extracts, write clean and quarantined rows, return the counts."""
    out = new_run_dir(spark, "ingest")
    counts = ingest.ingest_operational(spark, ops_of(spark, root), out)
    counts.write.mode("errorifexists").parquet(f"{out}/_counts")
    return spark.read.parquet(f"{out}/_counts")


def seed_database(spark: SparkSession, root: str) -> DataFrame:
    """Load the clean rows of the extracts into a new database with its own ids; return its enrolments."""
    out = new_run_dir(spark, "seed")
    ingest.ingest_operational(spark, ops_of(spark, root), out)
    database = seed.seed_database(spark, *ingest.read_ingested(spark, out), out)
    return database["enrollments"].select(*ENROLLMENT_KEY, "semester_level", "completed_on", *GRADES)


def model_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts with names, band and the enrolment's semester level."""
    view = star_view(warehouse_tables(spark, root))
    levels = current_enrollments(ops_of(spark, root)["enrollments"]).select(
        *ENROLLMENT_KEY, "semester_level")
    return view.join(levels, ENROLLMENT_KEY, "left").withColumn(
        "semester_level", F.coalesce("semester_level", F.lit(0)))


def failure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of failing for every open enrolment."""
    return risk_model.score_open(model_facts(spark, root))
