"""Integrity checks of the operational tables: values, uniqueness and references.

Each check is one pass per table producing violation rows; the tables' checks
are unioned.  Nothing is collected: the reports are DataFrames like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulametrics.functions.text import fold
from aulametrics.schemas import (AUDIT_ACTIONS, AUDIT_ENTITIES, ENROLLMENT_KEY, FOREIGN_KEYS,
                                 GRADES, MAX_LENGTH, NULLABLE, OPERATIONAL, PRIMARY_KEYS,
                                 UNIQUE_VALUES)

VALUE_CHECKED = ["persons", "students", "teachers", "registrars", "directors", "schools",
                 "regions", "subjects", "enrollments", "audit_log"]
UNIQUE_CHECKED = ["persons", "students", "teachers", "registrars", "directors", "schools",
                  "regions", "subjects", "teaching", "audit_log"]
REFERENCE_CHECKED = ["schools", "persons", "students", "teachers", "registrars", "directors",
                     "enrollments", "teaching", "audit_log"]
ALLOWED_CODES = {"entity": AUDIT_ENTITIES, "action": AUDIT_ACTIONS}
GRADE_LIMIT = "99.99"


def row_id(table: str) -> Column:
    """Text id of a row: its first column, or the enrolment key joined by ``|``."""
    if table == "enrollments":
        return F.concat_ws("|", *[F.col(c).cast("string") for c in ENROLLMENT_KEY])
    return F.col(OPERATIONAL[table].fields[0].name).cast("string")


def value_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, broken) for every value rule that applies to a table."""
    rules = []
    for f in OPERATIONAL[table].fields:
        c = F.col(f.name)
        if f.name not in NULLABLE:
            rules.append((f.name, "not_null", c.isNull()))
        if f.name in MAX_LENGTH and isinstance(f.dataType, T.StringType):
            rules.append((f.name, "too_long", F.length(c) > MAX_LENGTH[f.name]))
        if table == "enrollments" and f.name in GRADES:
            rules.append((f.name, "out_of_range", F.abs(c) > F.lit(GRADE_LIMIT)))
        if table == "audit_log" and f.name in ALLOWED_CODES:
            rules.append((f.name, "not_allowed", ~c.isin(*ALLOWED_CODES[f.name])))
    return rules


def value_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per distinct (row, column, rule) broken in a table."""
    hits = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, broken in value_rules(table)]))
    return (df.select(row_id(table).alias("row_id"), F.explode(hits).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_id", "v.column_name", "v.rule")
            .distinct())


def check_values(ops: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking NOT NULL, a string length, the grade range or an allowed-code list."""
    out = None
    for t in VALUE_CHECKED:
        v = value_violations(ops[t], t)
        out = v if out is None else out.unionByName(v)
    return out


def _key_groups(df: DataFrame, table: str, cols: list[str], folded: bool) -> DataFrame:
    name = "|".join(cols)
    any_null = F.col(cols[0]).isNull()
    for c in cols[1:]:
        any_null = any_null | F.col(c).isNull()
    present = df.filter(~any_null)
    parts = [fold(c) if folded else F.col(c).cast("string") for c in cols]
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return (present.groupBy(*[p.alias(f"_k{i}") for i, p in enumerate(parts)])
            .agg(F.min(text).alias("key_value"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(name).alias("key_name"),
                    "key_value", F.col("rows").cast("long")))


def check_unique(ops: Mapping[str, DataFrame]) -> DataFrame:
    """Keys held by two or more rows: primary keys, and unique values compared folded."""
    out = None
    for t in UNIQUE_CHECKED:
        checks = [(PRIMARY_KEYS[t], False)]
        checks += [([c], True) for c in UNIQUE_VALUES.get(t, [])]
        for cols, folded in checks:
            g = _key_groups(ops[t], t, cols, folded)
            out = g if out is None else out.unionByName(g)
    return out


def check_references(ops: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign keys pointing at nothing, with the number of distinct rows pointing there."""
    out = None
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = (ops[child].filter(F.col(col).isNotNull())
                   .join(ops[parent].select(F.col(pcol).alias(col)), col, "left_anti"))
        distinct = (orphans.dropDuplicates(["change_seq"]) if child == "enrollments"
                    else orphans.distinct())
        missing = (distinct.groupBy(F.col(col).alias("missing_id"))
                   .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                   .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                           "missing_id", "rows"))
        out = missing if out is None else out.unionByName(missing)
    return out


# Foreign keys of the star: (fact column, dimension, dimension key); completion is optional.
STAR_REFERENCES = [("student_sk", "dim_student", "student_sk"),
                   ("location_sk", "dim_location", "location_sk"),
                   ("subject_sk", "dim_subject", "subject_sk"),
                   ("enrolled_sk", "dim_date", "date_sk"),
                   ("completed_sk", "dim_date", "date_sk")]


def check_star_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact keys pointing at no dimension member; a NULL completion key is valid."""
    out = None
    fact = tables["fact_performance"]
    for col, dim, key in STAR_REFERENCES:
        missing = (fact.filter(F.col(col).isNotNull())
                   .join(tables[dim].select(F.col(key).alias(col)), col, "left_anti")
                   .groupBy(F.col(col).alias("missing_id"))
                   .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                   .select(F.lit("fact_performance").alias("table_name"),
                           F.lit(col).alias("column_name"), "missing_id", "rows"))
        out = missing if out is None else out.unionByName(missing)
    return out
