"""Dashboard and reporting aggregates over the star.

Inputs are star views (facts joined to location, subject and date; see
``plans.warehouse.star_view``).  Aggregations group on integer surrogate keys
first, so hashing and map-side combining work on longs; names are folded (case
and accents ignored) only on the aggregated rows, whose number is bounded by
the catalogues.  Distinct-student counts pre-aggregate per student, which turns
several distinct counts into one shuffle on ``student_sk``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions.grades import (both_first_partials_failed, count_if, exact_mean,
                                          exact_rate, hundredths)
from aulametrics.functions.text import fold

STUDENT = "student_sk"
GRADE_MEANS = {"mean_p1": "partial_1", "mean_p2": "partial_2", "mean_p3": "partial_3",
               "mean_final": "final_grade"}

#: Students whose subjects are compared with teachers' at once, and teaching rows they meet at once.
STUDENT_BLOCK = 1 << 18
TEACHING_GROUP = 1 << 20
COUNTING_TASKS = 64


def _blank(v: str | None) -> bool:
    return v is None or v == ""


def slice_facts(star: DataFrame, year: int | None = None, region: str | None = None,
                school: str | None = None) -> DataFrame:
    """Optional equality filters on enrolment year and on school name, else region name.

    A non-empty school overrides the region.  Names compare ignoring case and
    accents; white space counts.  The year filter prunes the fact's
    ``enrolled_year`` partitions and the name filters reach the location
    dimension before the join.
    """
    out = star
    if year is not None:
        out = out.filter(F.col("enrolled_year") == F.lit(int(year)))
    if not _blank(school):
        out = out.filter(fold("school_name") == fold(F.lit(school)))
    elif not _blank(region):
        out = out.filter(fold("region_name") == fold(F.lit(region)))
    return out


def per_student(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate facts per student (and ``by``): counts, sums and the risk flag."""
    return facts.groupBy(*by, STUDENT).agg(
        F.count(F.lit(1)).alias("facts"),
        count_if(F.col("passed") == 1).alias("passes"),
        F.sum(hundredths("final_grade")).alias("final_h"),
        F.sum(hundredths("partial_1")).alias("p1_h"),
        F.sum(hundredths("partial_2")).alias("p2_h"),
        F.sum(hundredths("partial_3")).alias("p3_h"),
        F.max(F.when(both_first_partials_failed(), 1).otherwise(0)).alias("risky"))


def student_counts(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Facts, passes and the risk flag per student (and ``by``)."""
    return per_student(facts, by).select(*by, STUDENT, "facts", "passes", "risky")


def summarize(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Students, facts, grade sums in hundredths, passes and at-risk students per group."""
    s = per_student(facts, by)
    return s.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("students"),
        F.coalesce(F.sum("facts"), F.lit(0)).cast("long").alias("facts"),
        F.coalesce(F.sum("passes"), F.lit(0)).cast("long").alias("passes"),
        F.sum("final_h").alias("final_h"), F.sum("p1_h").alias("p1_h"),
        F.sum("p2_h").alias("p2_h"), F.sum("p3_h").alias("p3_h"),
        F.coalesce(F.sum("risky"), F.lit(0)).cast("long").alias("at_risk"))


def _kpi_columns(prefix: str = "") -> list[Column]:
    return [F.col(prefix + "students").alias("students"),
            exact_mean(F.col(prefix + "final_h"), F.col(prefix + "facts")).alias("mean_final"),
            exact_rate(F.col(prefix + "passes"), F.col(prefix + "facts")).alias("pass_rate")]


def kpis(sliced: DataFrame) -> DataFrame:
    """Distinct students, mean final and pass rate per enrolment; an empty slice gives 0, NULL, NULL."""
    return summarize(sliced).select(*_kpi_columns())


def at_risk(sliced: DataFrame) -> DataFrame:
    """Distinct students who failed partials 1 and 2 of one enrolment; alert when any."""
    s = (sliced.filter(both_first_partials_failed())
         .agg(F.count_distinct(STUDENT).cast("long").alias("at_risk")))
    return s.select("at_risk", F.when(F.col("at_risk") > 0, "alert").otherwise("stable")
                    .alias("status"))


def grade_funnel(sliced: DataFrame) -> DataFrame:
    """Exact means of each partial and of the final over the slice; NULLs when empty."""
    return _mean_grades(sliced.agg(*_grade_sums()))


def _grade_sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("facts"),
            *[F.sum(hundredths(c)).alias(c) for c in GRADE_MEANS.values()]]


def _mean_grades(sums: DataFrame, *by: str) -> DataFrame:
    return sums.select(*by, *[exact_mean(F.col(c), F.col("facts")).alias(n)
                              for n, c in GRADE_MEANS.items()])


def subject_grade_trend(star: DataFrame) -> DataFrame:
    """Exact means of each partial and of the final per subject name and enrolment year.

    Names are merged ignoring case and accents and shown in their smallest
    spelling.  Facts are reduced per subject and year before names are folded.
    """
    per_subject = (star.groupBy("subject_sk", "enrolled_year")
                   .agg(F.min("subject_name").alias("spelling"), *_grade_sums())
                   .withColumn("_name", fold("spelling"))
                   .withColumn("subject_name", F.min("spelling").over(Window.partitionBy("_name"))))
    sums = per_subject.groupBy("subject_name", "enrolled_year").agg(
        *[F.sum(c).alias(c) for c in ["facts", *GRADE_MEANS.values()]])
    return _mean_grades(sums, "subject_name", "enrolled_year")


def kpis_yoy(star: DataFrame, year: int | None = None, region: str | None = None,
             school: str | None = None) -> DataFrame:
    """A slice's figures and their differences from the previous year in the same place.

    Both years come from one conditional aggregate over ``year IN (y, y-1)``.
    Differences subtract the rounded values with NULL as 0, and an empty
    previous year is still compared.  Without a year every difference is 0.
    """
    place = slice_facts(star, None, region, school)
    zero2, zero1 = F.lit(0).cast("decimal(4,2)"), F.lit(0).cast("decimal(4,1)")
    if year is None:
        return kpis(place).select(
            "*", F.lit(0).cast("long").alias("students_diff"),
            F.lit(0).cast("decimal(5,2)").alias("mean_diff"),
            F.lit(0).cast("decimal(5,1)").alias("rate_diff"))
    y = int(year)
    both = place.filter(F.col("enrolled_year").isin(y, y - 1))
    per = per_student(both, ["enrolled_year"])

    def side(yr: int, p: str) -> list[Column]:
        on = F.col("enrolled_year") == yr
        facts = F.coalesce(F.sum(F.when(on, F.col("facts"))), F.lit(0))
        return [count_if(on).alias(p + "students"), facts.alias(p + "facts"),
                F.coalesce(F.sum(F.when(on, F.col("passes"))), F.lit(0)).alias(p + "passes"),
                F.sum(F.when(on, F.col("final_h"))).alias(p + "final_h")]

    g = per.agg(*side(y, ""), *side(y - 1, "prev_"))
    cur, prev = _kpi_columns(""), _kpi_columns("prev_")
    g = g.select(*cur, *[c.alias("prev_" + n) for c, n in
                         zip(prev, ["students", "mean_final", "pass_rate"])])
    return g.select(
        "students", "mean_final", "pass_rate",
        (F.col("students") - F.col("prev_students")).cast("long").alias("students_diff"),
        (F.coalesce("mean_final", zero2) - F.coalesce("prev_mean_final", zero2))
        .cast("decimal(5,2)").alias("mean_diff"),
        (F.coalesce("pass_rate", zero1) - F.coalesce("prev_pass_rate", zero1))
        .cast("decimal(5,1)").alias("rate_diff"))


def _rates_by(facts: DataFrame, key: str, name: str, extra: Sequence[str] = ()) -> DataFrame:
    return facts.groupBy(*extra, key, name).agg(
        F.count(F.lit(1)).alias("facts"), count_if(F.col("passed") == 1).alias("passes"))


def _by_folded_name(rates: DataFrame, name: str, extra: Sequence[str] = ()) -> DataFrame:
    """Merge groups whose names are equal ignoring case and accents; show the smallest spelling."""
    return (rates.groupBy(*extra, fold(name).alias("_folded"))
            .agg(F.min(name).alias(name), F.sum("facts").cast("long").alias("facts"),
                 F.sum("passes").cast("long").alias("passes"))
            .drop("_folded"))


def _positioned(df: DataFrame, rate: str, name: str, partition: Sequence[str] = (),
                k: int | None = None) -> DataFrame:
    w = Window.orderBy(F.col(rate).desc_nulls_last(), F.col(name).asc())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col(rate).desc_nulls_last(),
                                                   F.col(name).asc())
    out = df.withColumn("position", F.row_number().over(w).cast("int"))
    if k is not None:
        out = out.filter(F.col("position") <= int(k))
    return out


def pass_rate_by_region(sliced: DataFrame) -> DataFrame:
    """Pass rate per region name (names merged ignoring case and accents), best first."""
    g = _by_folded_name(_rates_by(sliced, "location_sk", "region_name"), "region_name")
    g = g.withColumn("pass_rate", exact_rate("passes", "facts"))
    return _positioned(g, "pass_rate", "region_name").select("position", "region_name",
                                                             "pass_rate")


def top_schools(sliced: DataFrame, k: int = 7) -> DataFrame:
    """The k school names with the highest rounded pass rate; ties by name."""
    g = _by_folded_name(_rates_by(sliced, "location_sk", "school_name"), "school_name")
    g = g.withColumn("pass_rate", exact_rate("passes", "facts"))
    return _positioned(g, "pass_rate", "school_name", k=k).select("position", "school_name",
                                                                  "pass_rate")


def critical_subjects(sliced: DataFrame, k: int = 5) -> DataFrame:
    """The k subject names with the highest failure rate (computed directly, not 100 - pass rate)."""
    g = _by_folded_name(_rates_by(sliced, "subject_sk", "subject_name"), "subject_name")
    g = g.withColumn("fail_rate", exact_rate(F.col("facts") - F.col("passes"), "facts"))
    return _positioned(g, "fail_rate", "subject_name", k=k).select("position", "subject_name",
                                                                   "fail_rate")


def geo_drilldown(star: DataFrame, year: int | None = None, region: str | None = None,
                  school: str | None = None, k: int = 7) -> DataFrame:
    """Regions when no place is chosen, else the top k schools within the filter."""
    sliced = slice_facts(star, year, region, school)
    if _blank(region) and _blank(school):
        r = pass_rate_by_region(sliced)
        return r.select(F.lit("region").alias("level"), "position",
                        F.col("region_name").alias("name"), "pass_rate")
    t = top_schools(sliced, k)
    return t.select(F.lit("escuela").alias("level"), "position",
                    F.col("school_name").alias("name"), "pass_rate")


def pass_rate_by_age(sliced: DataFrame, dim_student: DataFrame) -> DataFrame:
    """Pass rate per current age band of the students; empty bands are absent.

    Facts are first reduced to one row per student, so the join with the
    (large) student dimension moves one row per student, not per fact.
    """
    return student_pass_rate_by_age(student_counts(sliced), dim_student)


def student_pass_rate_by_age(per: DataFrame, dim_student: DataFrame) -> DataFrame:
    """``pass_rate_by_age`` from the ``student_counts`` of a slice."""
    g = (per.join(dim_student.select(STUDENT, "age_band"), STUDENT)
         .groupBy("age_band").agg(F.sum("facts").alias("facts"), F.sum("passes").alias("passes"))
         .withColumn("pass_rate", exact_rate("passes", "facts")))
    return _positioned(g, "pass_rate", "age_band").select("position", "age_band", "pass_rate")


def filter_options(dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Years (descending), region and school names (ascending, folded-distinct) for the filters."""
    years = (dim_date.select("year").distinct()
             .select(F.lit("year").alias("kind"),
                     F.row_number().over(Window.orderBy(F.col("year").desc())).alias("position"),
                     F.col("year").cast("string").alias("value")))

    def names(col: str, kind: str) -> DataFrame:
        d = (dim_location.groupBy(fold(col).alias("_f")).agg(F.min(col).alias("value")))
        return d.select(F.lit(kind).alias("kind"),
                        F.row_number().over(Window.orderBy("value")).alias("position"), "value")

    out = years.unionByName(names("region_name", "region")).unionByName(
        names("school_name", "school"))
    return out.withColumn("position", F.col("position").cast("int"))


def kpi_cards(yoy: DataFrame, year: int | None) -> DataFrame:
    """Formatted cards and trend labels from ``kpis_yoy``'s row."""
    def trend(c: str) -> Column:
        if year is None:
            return F.lit("cumulative")
        return (F.when(F.col(c) > 0, "positive").when(F.col(c) < 0, "negative")
                .otherwise("neutral"))

    return yoy.select(
        F.format_number(F.col("students"), 0).alias("students_text"),
        F.coalesce(F.format_number(F.col("mean_final"), 2), F.lit("0.00")).alias("mean_text"),
        F.concat(F.coalesce(F.format_number(F.col("pass_rate"), 1), F.lit("0.0")),
                 F.lit("%")).alias("rate_text"),
        trend("students_diff").alias("students_trend"),
        trend("mean_diff").alias("mean_trend"),
        trend("rate_diff").alias("rate_trend"))


def kpis_all_slices(star: DataFrame, locations: DataFrame) -> DataFrame:
    """Figures and early-warning counts for every (enrolment year, school) at once.

    Aggregates on (year, location key) and takes names from the location
    dimension afterwards, so string columns never enter the hash aggregates.
    """
    s = summarize(star, ["enrolled_year", "location_sk"])
    names = locations.select("location_sk", "school_id", "school_name", "region_name")
    return (s.join(names, "location_sk")
            .select("enrolled_year", "school_id", "school_name", "region_name", "facts",
                    "students", *_kpi_columns()[1:], "at_risk"))


def kpis_approx(star: DataFrame, log_size: int = 12) -> DataFrame:
    """Like ``kpis_all_slices`` with an estimated distinct-student count.

    One aggregation per (year, school) with HyperLogLog sketches: no
    per-student shuffle.  A sketch has 2**``log_size`` counters, which gives a
    relative standard deviation of 1.6% at 12; small groups are counted almost exactly.
    """
    g = star.groupBy("enrolled_year", "location_sk", "school_id").agg(
        F.count(F.lit(1)).cast("long").alias("facts"),
        F.hll_sketch_estimate(F.hll_sketch_agg(STUDENT, log_size)).cast("double").alias("students"),
        F.sum(hundredths("final_grade")).alias("final_h"),
        count_if(F.col("passed") == 1).alias("passes"))
    return g.select("enrolled_year", "school_id", "facts", "students",
                    exact_mean("final_h", "facts").alias("mean_final"),
                    exact_rate("passes", "facts").alias("pass_rate"))


def kpis_by_year_region(star: DataFrame, locations: DataFrame) -> DataFrame:
    """Year-on-year figures per region name for every year between the first and last.

    Years without facts get 0, NULL, NULL; each difference subtracts the
    previous calendar year's rounded values with NULL as 0.
    """
    # regions are those of locations that have facts (a one-column aggregate of the fact)
    present = star.groupBy("location_sk").agg(F.count(F.lit(1)).alias("_n"))
    groups = _region_groups(locations).join(present.select("location_sk"), "location_sk",
                                            "left_semi")
    s = summarize(star.select("location_sk", "enrolled_year", STUDENT, "passed", "final_grade",
                              "partial_1", "partial_2", "partial_3")
                  .join(groups.select("location_sk", "_region"), "location_sk"),
                  ["_region", "enrolled_year"])
    names = groups.groupBy("_region").agg(F.min("region_name").alias("region_name"))
    lo, hi = star.agg(F.min("enrolled_year"), F.max("enrolled_year")).first()
    if lo is None:
        lo = hi = 0
    years = names.select("_region", "region_name",
                         F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))
    full = years.join(s.withColumnRenamed("enrolled_year", "year"), ["_region", "year"], "left")
    facts = F.coalesce("facts", F.lit(0))
    full = full.select("_region", "region_name", "year",
                       F.coalesce("students", F.lit(0)).cast("long").alias("students"),
                       exact_mean("final_h", facts).alias("mean_final"),
                       exact_rate(F.coalesce("passes", F.lit(0)), facts).alias("pass_rate"))
    w = Window.partitionBy("_region").orderBy("year")
    zero2, zero1 = F.lit(0).cast("decimal(4,2)"), F.lit(0).cast("decimal(4,1)")
    prev = {c: F.lag(c).over(w) for c in ["students", "mean_final", "pass_rate"]}
    return full.select(
        "region_name", F.col("year").cast("int").alias("year"), "students", "mean_final",
        "pass_rate",
        (F.col("students") - F.coalesce(prev["students"], F.lit(0))).cast("long")
        .alias("students_diff"),
        (F.coalesce("mean_final", zero2) - F.coalesce(prev["mean_final"], zero2))
        .cast("decimal(5,2)").alias("mean_diff"),
        (F.coalesce("pass_rate", zero1) - F.coalesce(prev["pass_rate"], zero1))
        .cast("decimal(5,1)").alias("rate_diff"))


def _region_groups(locations: DataFrame) -> DataFrame:
    """Location keys with their folded region name (one row per location)."""
    return (locations.select("location_sk", "region_name")
            .withColumn("_region", fold("region_name")))


def critical_subjects_per_school(star: DataFrame, k: int = 5) -> DataFrame:
    """Per school, the k subject names with the highest failure rate, with their fact counts."""
    r = _rates_by(star, "subject_sk", "subject_name", ["school_id"])
    g = _by_folded_name(r, "subject_name", ["school_id"])
    g = g.withColumn("fail_rate", exact_rate(F.col("facts") - F.col("passes"), "facts"))
    return (_positioned(g, "fail_rate", "subject_name", ["school_id"], k)
            .select("school_id", "position", "subject_name", "fail_rate", "facts"))


def top_schools_per_region(star: DataFrame, k: int = 7) -> DataFrame:
    """Per region name, the k school names with the highest pass rate."""
    r = _rates_by(star, "location_sk", "school_name", ["region_name"])
    r = r.groupBy(fold("region_name").alias("_region"), "school_name").agg(
        F.min("region_name").alias("region_name"), F.sum("facts").alias("facts"),
        F.sum("passes").alias("passes"))
    g = (r.groupBy("_region", fold("school_name").alias("_school"))
         .agg(F.min("school_name").alias("school_name"), F.sum("facts").alias("facts"),
              F.sum("passes").alias("passes")))
    region_names = r.groupBy("_region").agg(F.min("region_name").alias("region_name"))
    g = g.join(region_names, "_region").withColumn("pass_rate", exact_rate("passes", "facts"))
    return (_positioned(g, "pass_rate", "school_name", ["_region"], k)
            .select("region_name", "position", "school_name", "pass_rate"))


def at_risk_roster(star: DataFrame, dim_student: DataFrame) -> DataFrame:
    """Students behind the early-warning count, per enrolment year.

    One row per (year, student) with a fact failing partials 1 and 2, with the
    number of such facts and of those still open.
    """
    risky = star.filter(both_first_partials_failed())
    g = risky.groupBy("enrolled_year", STUDENT).agg(
        F.min("school_id").alias("school_id"), F.count(F.lit(1)).cast("long").alias("risky"),
        count_if(F.col("completed_sk").isNull()).alias("open_risky"))
    return (g.join(dim_student.select(STUDENT, "student_id", "student_no"), STUDENT)
            .select("enrolled_year", "student_id", "school_id", "student_no", "risky",
                    "open_risky"))


def _students_reached(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per teacher, count the students of one block of ``size`` who are at risk in any subject taught.

    Each subject's students are one row of bits, so a teacher's are those rows combined.
    """
    def reached(taught: pa.Table, risky: pa.Table) -> pa.Table:
        subjects, row = np.unique(risky["subject_id"].to_numpy(), return_inverse=True)
        places = (risky["student_sk"].to_numpy() % size)[np.argsort(row, kind="stable")]
        ends = np.cumsum(np.bincount(row, minlength=len(subjects)))
        bits = np.zeros((len(subjects), size // 64), np.uint64)
        for i, end in enumerate(ends):
            present = np.zeros(size, bool)
            present[places[ends[i - 1] if i else 0:end]] = True
            bits[i] = np.packbits(present).view(np.uint64)
        taught = taught.filter(pc.is_in(taught["subject_id"], pa.array(subjects, pa.int64()))).sort_by("teacher_id")
        teachers, first = np.unique(taught["teacher_id"].to_numpy(), return_index=True)
        lists = np.split(np.searchsorted(subjects, taught["subject_id"].to_numpy()), first[1:])[:len(teachers)]
        counts = [int(np.bitwise_count(np.bitwise_or.reduce(bits[rows], axis=0)).sum(dtype=np.int64)) for rows in lists]
        return pa.table({"teacher_id": pa.array(teachers, pa.int64()), "reached": pa.array(counts, pa.int64())})
    return reached


def _at_risk_by_teacher(risky: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per teacher, the distinct students of ``risky`` (subject_id, student_sk) in any subject of ``pairs``.

    Blocks of students meet groups of teachers, and only counts leave them.  So what is
    moved are the two tables, once for each group or block of the other, and never a
    set of students for each teacher.
    """
    pairs = pairs.where("teacher_id is not null and subject_id is not null")
    groups = pairs.count() // TEACHING_GROUP + 1
    block = F.floor(F.col(STUDENT) / STUDENT_BLOCK).alias("block")
    students = risky.select("subject_id", STUDENT, block, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    last = risky.agg(F.max(block)).first()[0] or 0
    taught = pairs.select("teacher_id", "subject_id", F.pmod(F.xxhash64("teacher_id"), F.lit(groups)).cast("int").alias("group"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("block"))
    # the number of tasks is fixed, as little data here means much counting
    taught, students = (t.repartition(COUNTING_TASKS, "group", "block") for t in (taught, students))
    return (taught.groupBy("group", "block").cogroup(students.groupBy("group", "block"))
            .applyInArrow(_students_reached(STUDENT_BLOCK), "teacher_id long, reached long")
            .groupBy("teacher_id").agg(F.sum("reached").alias("at_risk")))


def teacher_pass_rates(star: DataFrame, teaching: DataFrame) -> DataFrame:
    """Per teacher, results of every enrolment in the subjects they teach.

    Facts are reduced per subject first, then spread over the teaching bridge,
    so the fan-out is over subject totals, not over individual enrolments.  A
    student at risk counts once however many of a teacher's subjects they fail.
    """
    pairs = teaching.select("teacher_id", "subject_id").distinct()
    per_subject = star.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("facts"), count_if(F.col("passed") == 1).alias("passes"),
        F.sum(hundredths("final_grade")).alias("final_h"))
    totals = (pairs.join(per_subject, "subject_id").groupBy("teacher_id")
              .agg(F.count(F.lit(1)).cast("long").alias("subjects"),
                   F.sum("facts").cast("long").alias("facts"),
                   F.sum("passes").alias("passes"), F.sum("final_h").alias("final_h")))
    at_risk = _at_risk_by_teacher(star.filter(both_first_partials_failed()).select("subject_id", STUDENT), pairs)
    return (totals.join(at_risk, "teacher_id", "left")
            .select("teacher_id", "subjects", "facts",
                    exact_mean("final_h", "facts").alias("mean_final"),
                    exact_rate("passes", "facts").alias("pass_rate"),
                    F.coalesce("at_risk", F.lit(0)).cast("long").alias("at_risk")))


def headline_facts(star: DataFrame, year: int | None = None, region: str | None = None,
                   school: str | None = None) -> DataFrame:
    """Facts of the place and, with a year, of that year and the one before."""
    place = slice_facts(star, None, region, school)
    return place if year is None else place.filter(F.col("enrolled_year").isin(int(year), int(year) - 1))


def headline(star: DataFrame, year: int | None = None, region: str | None = None,
             school: str | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Headline figures, year-on-year differences, early warning and grade funnel in one row.

    Sums of grades need no grouping; only the students themselves are counted over
    ``student_counts`` of the ``headline_facts`` (per year, with a year), which a caller
    that has them can pass as ``counts``.
    """
    facts = headline_facts(star, year, region, school)
    if counts is None:
        counts = student_counts(facts, [] if year is None else ["enrolled_year"])
    zero2, zero1 = F.lit(0).cast("decimal(4,2)"), F.lit(0).cast("decimal(4,1)")
    if year is None:
        now, before = F.lit(True), F.lit(False)
    else:
        y = int(year)
        now, before = F.col("enrolled_year") == y, F.col("enrolled_year") == y - 1

    def total(cond: Column, col: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("long")

    people = counts.agg(
        count_if(now).alias("students"), total(now, "facts").alias("facts"),
        total(now, "passes").alias("passes"), total(now, "risky").alias("at_risk"),
        count_if(before).alias("prev_students"), total(before, "facts").alias("prev_facts"),
        total(before, "passes").alias("prev_passes"))
    grades = facts.agg(
        *[F.sum(F.when(now, hundredths(c))).alias(n) for c, n in
          [("final_grade", "final_h"), ("partial_1", "p1_h"), ("partial_2", "p2_h"), ("partial_3", "p3_h")]],
        F.sum(F.when(before, hundredths("final_grade"))).alias("prev_final_h"))
    g = people.crossJoin(grades)
    g = g.select("*", *[c.alias(n) for c, n in zip(_kpi_columns(), ["_s", "mean_final",
                                                                     "pass_rate"])][1:],
                 *[c.alias("prev_" + n) for c, n in zip(_kpi_columns("prev_"),
                                                        ["students", "mean_final", "pass_rate"])
                   ][1:])
    if year is None:
        diffs = [F.lit(0).cast("long"), F.lit(0).cast("decimal(5,2)"),
                 F.lit(0).cast("decimal(5,1)")]
    else:
        diffs = [(F.col("students") - F.col("prev_students")).cast("long"),
                 (F.coalesce("mean_final", zero2) - F.coalesce("prev_mean_final", zero2))
                 .cast("decimal(5,2)"),
                 (F.coalesce("pass_rate", zero1) - F.coalesce("prev_pass_rate", zero1))
                 .cast("decimal(5,1)")]
    return g.select(
        "students", "mean_final", "pass_rate", diffs[0].alias("students_diff"),
        diffs[1].alias("mean_diff"), diffs[2].alias("rate_diff"), "at_risk",
        F.when(F.col("at_risk") > 0, "alert").otherwise("stable").alias("status"),
        *[exact_mean(F.col(c), F.col("facts")).alias(n) for c, n in
          [("p1_h", "mean_p1"), ("p2_h", "mean_p2"), ("p3_h", "mean_p3")]])
