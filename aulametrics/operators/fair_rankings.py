"""Subjects compared as if average students took them, schools as if their mix of subjects did not matter.

Each final grade is taken as the level of its subject plus an effect of its student.
Levels and effects minimise the squared errors plus the squared effects.  A student's
effect follows from the levels, so it is eliminated: what remains is one equation per
subject, whose coefficients are sums over all students who took two subjects.  One pass
over the facts makes these sums.  The equations are then solved by conjugate gradients,
each step of which reads only the table of pairs of subjects.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.functions.grades import exact_mean, hundredths

#: The solution is taken once the remaining error is this small beside the initial one.
TOLERANCE = 1e-13


def conjugate_gradients(product: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solve ``product(x) == target`` for a symmetric positive definite ``product`` with this ``diagonal``."""
    x, rest = np.zeros_like(target), target.copy()
    step = scaled = rest / diagonal
    error = first = rest @ scaled
    while error > TOLERANCE ** 2 * first:
        image = product(step)
        length = error / (step @ image)
        x, rest = x + length * step, rest - length * image
        scaled = rest / diagonal
        error, before = rest @ scaled, error
        step = scaled + error / before * step
    return x


def _equations(cells: DataFrame) -> DataFrame:
    """Coefficients between subjects that a student shares: subject_id, other, weight, pull.

    ``cells`` has one row per student and subject, so the catalogue bounds a student's
    list.  Pairs are summed in the task that unfolds them, before the shuffle.
    """
    lists = (cells.groupBy("student_id").agg(F.collect_list(F.struct("subject_id", "facts", "total")).alias("taken"), F.sum("facts").alias("all")))
    share = F.col("a.facts") / (F.col("all") + 1)
    return (lists.select("all", "taken", F.explode("taken").alias("a")).select("all", "a", F.explode("taken").alias("b"))
            .groupBy(F.col("a.subject_id").alias("subject_id"), F.col("b.subject_id").alias("other"))
            .agg(F.sum(share * F.col("b.facts")).alias("weight"), F.sum(share * F.col("b.total")).alias("pull")))


def subject_levels(cells: DataFrame) -> DataFrame:
    """Level of each subject, in hundredths: subject_id, level.

    ``cells`` (student_id, subject_id, facts, total) holds the number of facts and their
    sum.  The driver keeps one number for each subject of the catalogue.
    """
    spark = cells.sparkSession
    pairs = _equations(cells).checkpoint()
    sums = cells.groupBy("subject_id").agg(F.sum("facts").alias("facts"), F.sum("total").alias("total"))
    pulls = pairs.groupBy("subject_id").agg(F.sum("pull").alias("pull"), F.sum(F.when(F.col("other") == F.col("subject_id"), F.col("weight"))).alias("own"))
    known = sums.join(pulls, "subject_id").orderBy("subject_id").toPandas()
    ids, facts = known["subject_id"].to_numpy(), known["facts"].to_numpy(float)

    def with_values(values: np.ndarray, key: str) -> DataFrame:
        return spark.createDataFrame(list(zip(ids.tolist(), values.tolist())), f"{key} long, level double")

    def product(values: np.ndarray) -> np.ndarray:
        shared = (pairs.join(with_values(values, "other"), "other").groupBy("subject_id")
                  .agg(F.sum(F.col("weight") * F.col("level")).alias("sum")).orderBy("subject_id").toPandas())
        return facts * values - shared["sum"].to_numpy()

    target = (known["total"] - known["pull"]).to_numpy(float)
    return with_values(conjugate_gradients(product, target, facts - known["own"].to_numpy(float)), "subject_id")


def fair_rankings(facts: DataFrame) -> DataFrame:
    """Raw and adjusted mean of every subject and school: kind, id, facts, mean_final, adjusted_mean.

    ``facts`` has one row per enrolment: student_id, subject_id, school_id, completed_on
    and final_grade; unfinished ones do not count.  A subject's adjusted mean is its
    level.  A school's is the mean of all grades plus what its students reach above the
    levels of their subjects.  An empty table gives an empty result.
    """
    cells = (facts.where(F.col("completed_on").isNotNull()).groupBy("school_id", "student_id", "subject_id")
             .agg(F.count(F.lit(1)).alias("facts"), F.sum(hundredths("final_grade")).alias("total")).checkpoint())
    levels = subject_levels(cells.groupBy("student_id", "subject_id").agg(F.sum("facts").alias("facts"), F.sum("total").alias("total")))
    total, count = cells.agg(F.sum("total"), F.sum("facts")).first()
    overall = total / count if count else 0.0
    places = (cells.groupBy("school_id", "subject_id").agg(F.sum("facts").alias("facts"), F.sum("total").alias("total"))
              .join(levels, "subject_id").checkpoint())

    def ranked(kind: str, adjusted: Column) -> DataFrame:
        return (places.groupBy(F.col(f"{kind}_id").alias("id"))
                .agg(F.sum("facts").alias("facts"), F.sum("total").alias("total"), adjusted.alias("adjusted"))
                .select(F.lit(kind).alias("kind"), "id", "facts", exact_mean("total", "facts").alias("mean_final"),
                        (F.col("adjusted") / 100).alias("adjusted_mean")))

    above = F.sum(F.col("total") - F.col("facts") * F.col("level")) / F.sum("facts")
    return ranked("subject", F.first("level")).unionByName(ranked("school", above + overall))
