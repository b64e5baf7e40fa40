"""Warehouse loads: initial build, scheduled full refresh and opt-in incremental refresh.

All loads follow the same steps: collapse the enrolment extract to current
rows, refresh the four dimensions, resolve the extract to surrogate keys,
merge the facts, and write ``load_state`` last.  Each step writes to a new
snapshot folder (see ``store``), so nothing is updated in place and a failed
run leaves the previous snapshot as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.operators import dimensions as dims_ops
from aulametrics.operators.enrollments import (after_watermark, changed_enrollments,
                                               current_enrollments)
from aulametrics.operators.extract import (EXTRACT_COLUMNS, enrollment_extract, fact_rows, resolve_keys,
                                           student_schools, unresolved_rows)
from aulametrics.operators.keys import assign_keys, max_key, spread
from aulametrics.operators.merge import upsert
from aulametrics.plans.store import Warehouse, advance_watermark, read_star, write_facts, write_star_table
from aulametrics.schemas import FACT_KEY, PARTIALS, STAR_VIEW_COLUMNS
from aulametrics.session import stored, work_dir
from aulametrics.sources.tables import Ops, initial_load_state

FACT_UPDATES = [*PARTIALS, "final_grade", "passed", "completed_sk"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def merge_facts(star: dict[str, DataFrame], incoming: DataFrame, update_cols: list[str]) -> DataFrame:
    """All facts of the enrolment years that ``incoming`` touches, after the merge into ``star``.

    A fact's key includes its enrolment date, so a key never changes year.
    Only the year partitions present in the incoming rows are read and joined;
    the others stay where they are, and years without any fact so far need no join.  New fact ids start above the largest id of
    all years, which ``fact_years`` knows.  The list of years is bounded by the
    calendar.
    """
    years = [r[0] for r in incoming.select("enrolled_year").distinct().collect()]
    start = max_key(star["fact_years"], "last_id")
    if star["fact_years"].filter(F.col("enrolled_year").isin(*years) if years else F.lit(False)).isEmpty():
        return assign_keys(incoming, FACT_KEY, "fact_id", start, ordered=False, size=incoming.count())
    touched = star["fact_performance"].filter(F.col("enrolled_year").isin(*years) if years else F.lit(False))
    return upsert(touched, incoming, FACT_KEY, update_cols, key_col="fact_id", ordered_keys=False,
                  materialize=True, key_start=start)


def write_concurrently(out: str, builders: dict[str, Callable[[], DataFrame]]
                       ) -> dict[str, DataFrame]:
    """Build and write independent star tables as concurrent Spark jobs.

    The dimensions do not depend on each other, so their (small) jobs share
    the cluster instead of queueing one after another.
    """
    def run(name: str) -> DataFrame:
        return write_star_table(builders[name](), out, name)

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(run, name) for name in builders}
        return {name: f.result() for name, f in futures.items()}


def _write_fact_and_rejects(out: str, resolved: DataFrame, fact: Callable[[], DataFrame],
                            years: DataFrame) -> None:
    """Write the fact and the unresolved extract rows as two concurrent jobs."""
    def rejects() -> None:
        unresolved_rows(resolved).write.mode("errorifexists").parquet(
            f"{out}/unresolved_facts")

    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(lambda: write_facts(fact(), out, years)),
                pool.submit(rejects)]
        for f in done:
            f.result()


def place_enrollments(ops: Ops, dim_student: DataFrame) -> DataFrame:
    """Every current enrolment with its student's school, region and key.

    ``school_id`` is NULL where the extract leaves the enrolment out.  The versions
    are dealt out by student once; collapsing them and looking students up need no
    further shuffle, as the stored students are brought to them.
    """
    versions = ops["enrollments"]
    students = stored(student_schools(ops["students"], ops["persons"], ops["schools"])
                      .join(dim_student.select("student_id", "student_sk"), "student_id", "left"), "placed-students")
    current = current_enrollments(spread(versions, "student_id", versions.count()))
    return current.join(students, "student_id", "left").select(*EXTRACT_COLUMNS, "student_sk")


def full_refresh(spark: SparkSession, ops: Ops, warehouse: Warehouse,
                 as_of: dt.datetime | None = None) -> str:
    """The scheduled load: upsert the dimensions and the fact, then advance the watermark.

    Matched facts take new grades, ``passed`` and completion key, but keep
    ``fact_id`` and the school they were first loaded with.  Nothing is
    deleted.  Rerunning on unchanged input gives an identical star.  Returns
    the path of the new snapshot.
    """
    work_dir(spark)
    as_of = as_of or _now()
    prev = warehouse.read()
    out = warehouse.next_path()
    dims = write_concurrently(out, {
        "dim_student": lambda: dims_ops.load_dim_student(prev["dim_student"], ops["students"]),
        "dim_location": lambda: dims_ops.load_dim_location(prev["dim_location"], ops["schools"],
                                                           ops["regions"]),
        "dim_subject": lambda: dims_ops.load_dim_subject(prev["dim_subject"], ops["subjects"]),
    })
    placed = stored(place_enrollments(ops, dims["dim_student"]), "placed-enrollments")
    dims["dim_date"] = write_star_table(dims_ops.load_dim_date(prev["dim_date"], placed), out, "dim_date")
    resolved = resolve_keys(placed.where("school_id is not null"), dims)
    _write_fact_and_rejects(out, resolved, lambda: merge_facts(
        prev, fact_rows(resolved), FACT_UPDATES), prev["fact_years"])
    write_star_table(advance_watermark(prev["load_state"], as_of), out, "load_state")
    return out


def initial_load(spark: SparkSession, ops: Ops, warehouse: Warehouse) -> str:
    """Set-based build of an empty warehouse; ``load_state`` keeps its initial row.

    Every member and fact is new, so keys are numbered directly with no merge.
    Its facts equal those of a first full refresh, except ``fact_id``.
    """
    work_dir(spark)
    out = warehouse.next_path()
    dims = write_concurrently(out, {
        "dim_student": lambda: assign_keys(dims_ops.student_members(ops["students"]),
                                           ["student_id"], "student_sk"),
        "dim_location": lambda: assign_keys(
            dims_ops.location_members(ops["schools"], ops["regions"]), ["school_id"],
            "location_sk", buckets=dims_ops.CATALOGUE_BUCKETS),
        "dim_subject": lambda: assign_keys(dims_ops.subject_members(ops["subjects"]),
                                           ["subject_id"], "subject_sk",
                                           buckets=dims_ops.CATALOGUE_BUCKETS),
    })
    placed = stored(place_enrollments(ops, dims["dim_student"]), "placed-enrollments")
    dates = assign_keys(dims_ops.date_members(dims_ops.observed_dates(placed)), ["date"], "date_sk",
                        buckets=dims_ops.CATALOGUE_BUCKETS)
    dims["dim_date"] = write_star_table(dates, out, "dim_date")
    resolved = resolve_keys(placed.where("school_id is not null"), dims)
    _write_fact_and_rejects(out, resolved, lambda: assign_keys(
        fact_rows(resolved), FACT_KEY, "fact_id", ordered=False, size=resolved.count()), read_star(spark, None)["fact_years"])
    write_star_table(initial_load_state(spark), out, "load_state")
    return out


def incremental_refresh(spark: SparkSession, ops: Ops, warehouse: Warehouse,
                        watermark: dt.datetime | None = None,
                        as_of: dt.datetime | None = None) -> str:
    """Opt-in incremental load of the enrolments dated after the watermark.

    Known gaps, kept on purpose: dates are compared with the watermark, so a
    grade-only edit of an enrolment dated before it is missed; a matched fact
    keeps its old completion key and school; a new enrolment whose enrolment
    date is not in ``dim_date`` (only dates after the watermark are added) is
    skipped.  The watermark defaults to the star's ``load_state``.
    """
    from aulametrics.plans.store import last_processed

    work_dir(spark)
    as_of = as_of or _now()
    prev = warehouse.read()
    w = watermark or last_processed(prev["load_state"])
    out = warehouse.next_path()
    versions = ops["enrollments"]
    current = current_enrollments(spread(versions, "student_id", versions.count()))
    changed = stored(changed_enrollments(current, w), "changed-enrollments")
    members = changed_members(ops, changed, w)
    stu = ops["students"].join(members.filter(F.col("kind") == "student")
                               .select(F.col("id").alias("person_id")), "person_id", "left_semi")
    sch = ops["schools"].join(members.filter(F.col("kind") == "school")
                              .select(F.col("id").alias("school_id")), "school_id", "left_semi")
    sub = ops["subjects"].join(members.filter(F.col("kind") == "subject")
                               .select(F.col("id").alias("subject_id")), "subject_id", "left_semi")
    new_dates = members.filter(F.col("kind") == "date").select(F.col("day").alias("date"))
    dims = write_concurrently(out, {
        "dim_student": lambda: dims_ops.load_dim_student(prev["dim_student"], stu),
        "dim_location": lambda: dims_ops.load_dim_location(prev["dim_location"], sch,
                                                           ops["regions"]),
        "dim_subject": lambda: dims_ops.load_dim_subject(prev["dim_subject"], sub),
        "dim_date": lambda: dims_ops.add_dates(prev["dim_date"], new_dates),
    })
    extract = enrollment_extract(spread(changed, "student_id", changed.count()), ops["students"], ops["persons"], ops["schools"])
    resolved = stored(resolve_keys(extract, dims), "resolved")
    # One merge: matched facts take the new grades and pass flag but keep
    # completion key, school and fact id; new keys are inserted whole.
    _write_fact_and_rejects(out, resolved, lambda: merge_facts(
        prev, fact_rows(resolved), [*PARTIALS, "final_grade", "passed"]), prev["fact_years"])
    write_star_table(advance_watermark(prev["load_state"], as_of), out, "load_state")
    return out


def changed_members(ops: Ops, changed: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Dimension members an incremental load refreshes, as (kind, id, day) rows.

    Students of changed enrolments that are in ``students``; their persons'
    schools that are in ``schools``; subjects in ``subjects``; and enrolment
    or completion dates that are themselves after the watermark.
    """
    stu = (changed.select(F.col("student_id").alias("person_id")).distinct()
           .join(ops["students"].select("person_id"), "person_id", "left_semi"))
    sch = (stu.join(ops["persons"].select("person_id", "school_id"), "person_id")
           .select("school_id").distinct()
           .join(ops["schools"].select("school_id"), "school_id", "left_semi"))
    sub = (changed.select("subject_id").distinct()
           .join(ops["subjects"].select("subject_id"), "subject_id", "left_semi"))
    dates = (changed.select(F.explode(F.array("enrolled_on", "completed_on")).alias("day"))
             .filter(F.col("day").isNotNull() & after_watermark("day", watermark)).distinct())
    none_id, none_day = F.lit(None).cast("long"), F.lit(None).cast("date")
    return (stu.select(F.lit("student").alias("kind"), F.col("person_id").alias("id"),
                       none_day.alias("day"))
            .unionByName(sch.select(F.lit("school").alias("kind"),
                                    F.col("school_id").alias("id"), none_day.alias("day")))
            .unionByName(sub.select(F.lit("subject").alias("kind"),
                                    F.col("subject_id").alias("id"), none_day.alias("day")))
            .unionByName(dates.select(F.lit("date").alias("kind"), none_id.alias("id"), "day")))


def star_view(tables: dict[str, DataFrame], with_student: bool = True,
              with_dates: bool = True) -> DataFrame:
    """Facts joined to their dimensions: ids, names, band, dates and grades.

    The location and subject dimensions are bounded catalogues and are
    joined by broadcast after the planner's size check.  Inner joins are never
    removed by the optimizer, so the others are joined only when asked for:
    the date dimension (``with_dates``; aggregates use ``enrolled_year`` and
    ``completed_sk``) and the student dimension, which grows with the data
    (``with_student``; otherwise ``student_sk`` stands for the student).
    """
    f = tables["fact_performance"]
    v = (f.join(tables["dim_location"].select("location_sk", "school_id", "school_name",
                                              "region_name"), "location_sk")
         .join(tables["dim_subject"].select("subject_sk", "subject_id", "subject_name"),
               "subject_sk"))
    if with_dates:
        d = tables["dim_date"]
        v = (v.join(d.select(F.col("date_sk").alias("enrolled_sk"),
                             F.col("date").alias("enrolled_on")), "enrolled_sk")
             .join(d.select(F.col("date_sk").alias("completed_sk"),
                            F.col("date").alias("completed_on")), "completed_sk", "left"))
    if with_student:
        v = v.join(tables["dim_student"].select("student_sk", "student_id", "student_no",
                                                "age_band"), "student_sk")
        return v.select(*STAR_VIEW_COLUMNS, "student_sk") if with_dates else v
    return v


def star_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """The reporting view of the facts: one row per enrolment key with names and grades."""
    return star_view(tables).select(*STAR_VIEW_COLUMNS)
