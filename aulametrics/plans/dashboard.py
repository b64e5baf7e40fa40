"""The directors' dashboard as one nested record.

Headline figures, the early warning and the age bands share one stored
per-student aggregate; the geographic panel, critical subjects and age bands
are small ranked lists collected into arrays.  The document is
one row whose ``json`` column is the serialised form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.operators import analytics as A
from aulametrics.plans.warehouse import star_view
from aulametrics.session import stored


def _as_list(df: DataFrame, fields: list[tuple[str, str]], name: str) -> DataFrame:
    items = F.struct(*[F.col(src).alias(dst) for src, dst in fields])
    return df.agg(F.sort_array(F.collect_list(F.struct("position", items.alias("v"))))
                  .alias("_l")).select(F.transform("_l", lambda x: x["v"]).alias(name))


def dashboard(tables: dict[str, DataFrame], year: int | None = None, region: str | None = None,
              school: str | None = None) -> DataFrame:
    """One row: ``kpi``, ``insight``, ``embudo``, ``geo_nivel``, ``geografia``, ``materias``,
    ``edades`` and the whole document as ``json``.

    Lists are bounded by construction: at most the number of regions (or
    k schools), five subjects and five age bands.
    """
    view = star_view(tables, with_student=False, with_dates=False)
    sliced = A.slice_facts(view, year, region, school)
    facts = A.headline_facts(view, year, region, school)
    counts = stored(A.student_counts(facts, [] if year is None else ["enrolled_year"]), "student-counts")
    head = A.headline(view, year, region, school, counts)
    kpi = head.select(F.struct(
        F.format_number("students", 0).alias("alumnos"),
        F.col("students_diff").alias("alumnos_dif"),
        F.coalesce(F.format_number("mean_final", 2), F.lit("0.00")).alias("promedio"),
        F.col("mean_diff").alias("promedio_dif"),
        F.concat(F.coalesce(F.format_number("pass_rate", 1), F.lit("0.0")), F.lit("%"))
        .alias("aprobacion"),
        F.col("rate_diff").alias("aprobacion_dif")).alias("kpi"),
        F.struct("at_risk", "status").alias("insight"),
        F.struct(F.col("mean_p1").alias("p1"), F.col("mean_p2").alias("p2"),
                 F.col("mean_p3").alias("p3"), F.col("mean_final").alias("final"))
        .alias("embudo"))
    geo = A.geo_drilldown(view, year, region, school)
    level = "region" if A._blank(region) and A._blank(school) else "escuela"
    geo_list = _as_list(geo, [("name", "nombre"), ("pass_rate", "valor")], "geografia")
    subjects = _as_list(A.critical_subjects(sliced),
                        [("subject_name", "nombre_materia"), ("fail_rate", "reprobacion")],
                        "materias")
    of_slice = counts if year is None else counts.filter(F.col("enrolled_year") == int(year))
    ages = _as_list(A.student_pass_rate_by_age(of_slice, tables["dim_student"]),
                    [("age_band", "rango_edad"), ("pass_rate", "aprobacion")], "edades")
    # every part is exactly one row; they are joined on a constant document key
    parts = [p.withColumn("_doc", F.lit(1)) for p in [kpi, geo_list, subjects, ages]]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_doc")
    out = out.select("kpi", "insight", "embudo", F.lit(level).alias("geo_nivel"), "geografia",
                     "materias", "edades")
    return out.withColumn("json", F.to_json(F.struct(*out.columns),
                                            {"ignoreNullFields": "false"}))
