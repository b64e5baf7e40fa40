"""Intakes followed term by term: who still enrols, and whether the early warning foretold who left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions.grades import both_first_partials_failed, exact_rate

COHORT = ["school_id", "intake"]


def term_number(day: str) -> Column:
    """Half-years since year 0: January to June is a year's first term, the rest its second."""
    return F.year(day) * 2 + F.when(F.month(day) > 6, 1).otherwise(0)


def cohort_retention(facts: DataFrame) -> DataFrame:
    """One row per school, intake and term from the intake to the latest term of any fact.

    ``facts`` has one row per enrolment: student_id, school_id, enrolled_on and the
    first two partials.  A student belongs to the term of their earliest fact in the
    school.  One shuffle reduces each student to the terms with a fact, which the
    calendar bounds; all later steps work on counts per intake and term.  An empty
    table gives an empty result.
    """
    terms = facts.select("school_id", "student_id", term_number("enrolled_on").alias("term"),
                         both_first_partials_failed().alias("risky"))
    latest = terms.agg(F.max("term")).first()[0]
    students = (terms.groupBy("school_id", "student_id")
                .agg(F.collect_set("term").alias("terms"), F.collect_set(F.when(F.col("risky"), F.col("term"))).alias("risky"))
                .select("school_id", F.array_min("terms").alias("intake"), F.array_max("terms").alias("last"), "terms", "risky"))
    risky, leaves = F.array_contains("risky", F.col("term")), F.col("term") == F.col("last")
    counts = (students.withColumn("term", F.explode("terms")).groupBy(*COHORT, "term")
              .agg(F.count(F.lit(1)).alias("active"), F.count_if(leaves).alias("leaving"),
                   F.count_if(risky).alias("at_risk"), F.count_if(risky & leaves).alias("at_risk_left")))
    every_term = (counts.select(*COHORT).distinct()
                  .withColumn("term", F.explode(F.sequence("intake", F.lit(latest).cast("int")))))
    from_now_on = Window.partitionBy(*COHORT).orderBy(F.desc("term"))
    sizes = Window.partitionBy(*COHORT)
    figures = ["active", "leaving", "at_risk", "at_risk_left"]
    return (every_term.join(counts, [*COHORT, "term"], "left").fillna(0, figures)
            .withColumn("remaining", F.sum("leaving").over(from_now_on))
            .withColumn("intake_size", F.sum("leaving").over(sizes))
            .select("school_id", F.expr("int(intake div 2)").alias("intake_year"), (F.col("intake") % 2 + 1).alias("intake_semester"),
                    (F.col("term") - F.col("intake")).alias("terms_later"), "intake_size", "active", "remaining",
                    exact_rate("remaining", "intake_size").alias("retention"), "at_risk",
                    F.when(F.col("term") < latest, F.col("at_risk_left")).alias("at_risk_left")))
