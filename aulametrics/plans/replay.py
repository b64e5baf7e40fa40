"""What the scheduled refreshes would have produced over history, computed in one pass.

The refresh runs at 00:00 UTC on days 1, 8, 15, 22 and 29 of every month and
sees the enrolment versions committed strictly before it.  Replaying hundreds
of runs one after another would rescan the extract hundreds of times.  Instead
each version is stamped with the first run that sees it (a column expression,
no join), the versions that become current are kept per key with a window
over that key's few versions, and every state contributes +value at the run
where it starts and -value at the run where a newer version replaces it.
Summing those deltas over the run calendar (a few hundred rows, bounded by the
calendar, not by the data) gives every run's figures.  Because nothing is
deleted and a fact keeps its first school, this equals the sequential replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulametrics.functions.grades import (exact_mean, exact_rate, fill_grades, final_grade, hundredths,
                                          passed)
from aulametrics.operators.dimensions import CATALOGUE_BUCKETS
from aulametrics.operators.keys import assign_keys
from aulametrics.schemas import ENROLLMENT_KEY, LOAD_PROCESS, PARTIALS
from aulametrics.sources.tables import Ops

RUN_DAYS = [1, 8, 15, 22, 29]
FIRST_RUN = dt.date(2018, 1, 1)
LAST_RUN = dt.date(2027, 1, 1)
#: What a fact holds besides its key.
HELD = ["completed_on", *PARTIALS, "final_grade", "passed"]


def run_dates(spark: SparkSession, start: dt.date = FIRST_RUN, end: dt.date = LAST_RUN
              ) -> DataFrame:
    """The refresh calendar: days 1, 8, 15, 22 and 29 of each month within [start, end]."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"))
    return days.filter(F.dayofmonth("run_date").isin(*RUN_DAYS))


def first_run_after(ts: Column) -> Column:
    """The first run date strictly after a timestamp (runs are at midnight UTC)."""
    x = F.date_add(F.to_date(ts), 1)
    d = F.dayofmonth(x)
    k = F.call_function("div", d + 5, F.lit(7)) * 7 + 1
    same_month = (k <= 29) & (k <= F.dayofmonth(F.last_day(x)))
    return F.when(same_month, F.make_date(F.year(x), F.month(x), k)).otherwise(
        F.add_months(F.trunc(x, "month"), 1))


def version_states(enrollments: DataFrame, start: dt.date = FIRST_RUN,
                   end: dt.date = LAST_RUN) -> DataFrame:
    """Per key, the versions that become current at some run, with the run range they hold.

    Columns: the key, ``start_run``, ``end_run`` (NULL if still current at the
    last run), the version's ``completed_on`` and partials.
    """
    v = (enrollments.dropDuplicates(["change_seq"])
         .withColumn("start_run", F.greatest(first_run_after(F.col("updated_at")),
                                             F.lit(start)))
         .filter(F.col("start_run") <= F.lit(end)))
    # the version with the highest change_seq among those first seen at each run
    per_run = v.groupBy(*ENROLLMENT_KEY, "start_run").agg(
        F.max("change_seq").alias("change_seq"),
        *[F.max_by(c, "change_seq").alias(c) for c in ["completed_on", *PARTIALS]])
    w = Window.partitionBy(*ENROLLMENT_KEY).orderBy("start_run")
    best_before = F.max("change_seq").over(w.rowsBetween(Window.unboundedPreceding, -1))
    states = (per_run.withColumn("_before", best_before)
              .filter(F.col("_before").isNull() | (F.col("change_seq") > F.col("_before")))
              .drop("_before"))
    return states.withColumn("end_run", F.lead("start_run").over(w))


def _resolvable_keys(ops: Ops) -> DataFrame:
    """Students and subjects whose enrolments a full refresh turns into facts."""
    stu = (ops["students"].select(F.col("person_id").alias("student_id"))
           .join(ops["persons"].select(F.col("person_id").alias("student_id"), "school_id"),
                 "student_id")
           .join(ops["schools"].select("school_id", "region_id"), "school_id")
           .join(ops["regions"].select("region_id"), "region_id")
           .select("student_id"))
    return stu


def fact_history(ops: Ops, start: dt.date = FIRST_RUN, end: dt.date = LAST_RUN) -> DataFrame:
    """Every fact with the runs between which the star held it: ``from_run`` to before ``to_run``.

    One row per enrolment and longest span of runs with equal values; ``to_run`` is
    NULL if the span reaches the last run.  Versions that no run shows leave no row.
    """
    states = (version_states(ops["enrollments"], start, end)
              .join(_resolvable_keys(ops), "student_id", "left_semi")
              .join(ops["subjects"].select("subject_id"), "subject_id", "left_semi"))
    facts = fill_grades(states.withColumn("final_grade", final_grade())).withColumn("passed", passed())
    by_run = Window.partitionBy(*ENROLLMENT_KEY).orderBy("start_run")
    values = F.struct(*HELD)
    spans = facts.withColumn("_same", values.eqNullSafe(F.lag(values).over(by_run))).where("not _same")
    return spans.select(*ENROLLMENT_KEY, F.col("start_run").alias("from_run"), F.lead("start_run").over(by_run).alias("to_run"), *HELD)


def star_at(history: DataFrame, run: dt.date) -> DataFrame:
    """The facts that the star held after the run of the given date."""
    then = F.lit(run)
    return history.where((F.col("from_run") <= then) & (F.col("to_run").isNull() | (F.col("to_run") > then))).drop("from_run", "to_run")


def load_states(spark: SparkSession, start: dt.date = FIRST_RUN, end: dt.date = LAST_RUN) -> DataFrame:
    """The load state after each run."""
    return run_dates(spark, start, end).select("run_date", F.lit(LOAD_PROCESS).alias("process_name"),
                                               F.col("run_date").cast("timestamp_ntz").alias("last_processed"))


def weekly_replay(spark: SparkSession, history: DataFrame, start: dt.date = FIRST_RUN,
                  end: dt.date = LAST_RUN) -> DataFrame:
    """Facts, students, mean final and pass rate after each scheduled run, from the ``fact_history`` of those runs."""
    states = history.select(*ENROLLMENT_KEY, "from_run", "to_run", hundredths("final_grade").alias("_h"),
                            F.col("passed").alias("_p"))
    first = F.min("from_run").over(Window.partitionBy(*ENROLLMENT_KEY))
    starts = states.select(F.col("from_run").alias("run_date"),
                           F.when(F.col("from_run") == first, 1).otherwise(0).alias("d_facts"),
                           F.col("_h").alias("d_h"), F.col("_p").alias("d_p"))
    ends = states.filter(F.col("to_run").isNotNull()).select(
        F.col("to_run").alias("run_date"), F.lit(0).alias("d_facts"),
        (-F.col("_h")).alias("d_h"), (-F.col("_p")).alias("d_p"))
    deltas = starts.unionByName(ends).groupBy("run_date").agg(
        F.sum("d_facts").alias("d_facts"), F.sum("d_h").alias("d_h"), F.sum("d_p").alias("d_p"))
    newcomers = (states.groupBy("student_id").agg(F.min("from_run").alias("run_date"))
                 .groupBy("run_date").agg(F.count(F.lit(1)).alias("d_students")))
    runs = run_dates(spark, start, end)
    # one row per run date: the calendar is bounded, so a single ordered window is fine
    cum = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    t = (runs.join(deltas, "run_date", "left").join(newcomers, "run_date", "left")
         .select("run_date", *[F.sum(F.coalesce(c, F.lit(0))).over(cum).alias(c[2:])
                               for c in ["d_facts", "d_h", "d_p", "d_students"]]))
    return t.select("run_date", F.col("facts").cast("long"), F.col("students").cast("long"),
                    exact_mean("h", "facts").alias("mean_final"),
                    exact_rate("p", "facts").alias("pass_rate"))


def date_keys_replay(spark: SparkSession, enrollments: DataFrame, start: dt.date = FIRST_RUN,
                     end: dt.date = LAST_RUN) -> DataFrame:
    """Date keys as the scheduled runs would assign them, with the run that added each date.

    Each run adds the dates its current rows show and numbers them after the
    previous maximum in date order, so keys follow (first run, date).
    """
    states = version_states(enrollments, start, end)
    shown = F.array_distinct(F.array("enrolled_on", F.coalesce("completed_on", "enrolled_on")))
    dates = (states.select(F.explode(shown).alias("date"), "start_run")
             .groupBy("date").agg(F.min("start_run").alias("first_run")))
    order = (F.unix_date("first_run").cast("long") * 10_000_000
             + F.unix_date("date").cast("long") + 5_000_000)
    keyed = assign_keys(dates.withColumn("_order", order), ["_order"], "date_sk", buckets=CATALOGUE_BUCKETS)
    return keyed.select("date", "date_sk", "first_run")


def replay_refreshes(spark: SparkSession, ops: Ops, warehouse, runs: list[dt.date]
                     ) -> DataFrame:
    """Run the full refresh at each given run date, one after another, on one warehouse.

    Each run sees the enrolment versions committed before its date, merges
    them into the star the previous run left and advances ``load_state`` to
    the run date.  Returns the figures after each run.  Meant for short ranges
    (it rescans the extract once per run); ``weekly_replay`` gives the same
    figures for the whole calendar in one pass.
    """
    from aulametrics.functions.calendar import ts_lit
    from aulametrics.operators.analytics import summarize
    from aulametrics.plans.store import read_star
    from aulametrics.plans.warehouse import full_refresh, star_view

    out = None
    for run in runs:
        stamp = dt.datetime.combine(run, dt.time())
        seen = ops.replace(enrollments=ops["enrollments"].filter(
            F.col("updated_at") < ts_lit(stamp)))
        path = full_refresh(spark, seen, warehouse, as_of=stamp)
        s = summarize(star_view(read_star(spark, path), with_student=False))
        row = s.select(F.lit(run).alias("run_date"), "facts", "students",
                       exact_mean("final_h", "facts").alias("mean_final"),
                       exact_rate("passes", "facts").alias("pass_rate"))
        out = row if out is None else out.unionByName(row)
    return out
