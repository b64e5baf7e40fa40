"""The stored cube: headline figures for every combination of levels, with all subtotals.

A student counts once in each group, however many facts they have there.  Instead of
copying the facts once for each combination, each student's facts are sorted a few
times, and one that differs from the fact before it is marked as the first of its
group.  Marks can be summed like any other figure, so facts are first reduced to the
finest cells, and only those, whose number the catalogues and the calendar bound, are
added up to all combinations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions.grades import both_first_partials_failed, exact_mean, exact_rate, hundredths
from aulametrics.operators.keys import spread

TIMES = ((), ("enrolled_year",), ("enrolled_year", "semester"))
PLACES = ((), ("region_id",), ("region_id", "school_id"))
SUBJECTS = ((), ("subject_id",))
BANDS = ((), ("age_band",))
CUBE_KEY = ["enrolled_year", "semester", "region_id", "school_id", "subject_id", "age_band"]

#: Combinations of levels, without the age band: a student has one, so their marks hold with and without it.
LEVELS = [(*t, *p, *s) for t in TIMES for p in PLACES for s in SUBJECTS]
#: Sort orders of a student's facts; each combination is the start of one of them.
ORDERS = [("subject_id", "enrolled_year", "semester", "region_id", "school_id"),
          ("enrolled_year", "semester", "region_id", "school_id", "subject_id"),
          ("region_id", "school_id", "subject_id", "enrolled_year", "semester"),
          ("region_id", "subject_id", "enrolled_year", "school_id", "semester"),
          ("enrolled_year", "region_id", "school_id", "semester", "subject_id")]


def _agreeing(order: Sequence[str], earlier: Column) -> Column:
    """How many of the leading columns of ``order`` a row shares with an ``earlier`` one; -1 if there is none."""
    shared = F.when(earlier.isNull(), -1)
    for i, c in enumerate(order):
        shared = shared.when(~F.col(c).eqNullSafe(earlier[c]), i)
    return shared.otherwise(len(order))


def _compared(facts: DataFrame) -> DataFrame:
    """Add for each sort order what a fact shares with its student's fact before it, and a risky fact with the risky one before it."""
    for i, order in enumerate(ORDERS):
        by_order = Window.partitionBy("student_id").orderBy(*order)
        risky = F.last(F.when(F.col("risky") == 1, F.struct(*order)), ignorenulls=True)
        facts = (facts.withColumns({"before": F.lag(F.struct(*order)).over(by_order),
                                    "risky_before": risky.over(by_order.rowsBetween(Window.unboundedPreceding, -1))})
                 .withColumns({f"shared_{i}": _agreeing(order, F.col("before")), f"risky_shared_{i}": _agreeing(order, F.col("risky_before"))})
                 .drop("before", "risky_before"))
    return facts


def _marks() -> dict[str, Column]:
    """For each combination, whether a fact is its student's first in the group, and whether it is the first one there at risk."""
    marks = {}
    for i, level in enumerate(LEVELS):
        order = next(n for n, o in enumerate(ORDERS) if set(o[:len(level)]) == set(level))
        marks[f"first_{i}"] = F.col(f"shared_{order}") < len(level)
        marks[f"risky_{i}"] = (F.col("risky") == 1) & (F.col(f"risky_shared_{order}") < len(level))
    return marks


def performance_cube(facts: DataFrame, size: int | None = None) -> DataFrame:
    """Figures of ``facts`` for three levels of time, three of place, and with or without subject and age band.

    ``facts`` has one row per enrolment: student_id, the columns of ``CUBE_KEY`` and
    the grades.  One row per combination of values with a fact; a column that is
    summed over is NULL.  An empty table gives an empty cube.  ``size`` is about
    the number of facts, which are counted if it is not given.
    """
    rows = facts.select("student_id", *CUBE_KEY, "passed", hundredths("final_grade").alias("final_h"),
                        both_first_partials_failed().cast("int").alias("risky"))
    compared = _compared(spread(rows, "student_id", facts.count() if size is None else size))
    sums = ["facts", "passed", "final_h"]
    cells = compared.groupBy(*CUBE_KEY).agg(F.count(F.lit(1)).alias("facts"), *(F.sum(c).alias(c) for c in sums[1:]),
                                          *(F.count_if(mark).alias(name) for name, mark in _marks().items()))
    groups = F.array(*(F.struct(*(F.when(F.lit(c in {*level, *band}), F.col(c)).alias(c) for c in CUBE_KEY), *sums,
                                F.col(f"first_{i}").alias("students"), F.col(f"risky_{i}").alias("at_risk"))
                       for i, level in enumerate(LEVELS) for band in BANDS))
    return (cells.select(F.inline(groups)).groupBy(*CUBE_KEY)
            .agg(*(F.sum(c).alias(c) for c in [*sums, "students", "at_risk"]))
            .select(*CUBE_KEY, "facts", "students", exact_mean("final_h", "facts").alias("mean_final"),
                    exact_rate("passed", "facts").alias("pass_rate"), "at_risk"))
