"""Ingestion of raw operational extracts into a clean snapshot with a quarantine.

Each table is read with its declared schema (a type mismatch fails the read),
exact repeats collapse, and enrolments become their current rows.  A row is
quarantined when a value rule, a uniqueness rule (all holders of a duplicated
key) or a reference rule flags it; the reasons travel with the row.  Clean
and quarantined rows are written per table, and the job returns the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.functions.text import fold
from aulametrics.operators.enrollments import current_enrollments
from aulametrics.operators.quality import UNIQUE_CHECKED, value_rules
from aulametrics.schemas import FOREIGN_KEYS, OPERATIONAL_TABLES, PRIMARY_KEYS, UNIQUE_VALUES
from aulametrics.sources.tables import Ops


def _reasons(rows: DataFrame, table: str, raw: DataFrame, ops: Ops) -> DataFrame:
    """Add ``reasons``: the broken rules of each row (empty when clean)."""
    out = rows
    flags = [F.array_compact(F.array(*[F.when(broken, F.lit(f"{column}:{rule}"))
                                       for column, rule, broken in value_rules(table)]))]
    if table in UNIQUE_CHECKED:
        checks = [(PRIMARY_KEYS[table], False)] + [([c], True)
                                                    for c in UNIQUE_VALUES.get(table, [])]
        for i, (cols, folded) in enumerate(checks):
            keys = [fold(c) if folded else F.col(c) for c in cols]
            names = [f"_u{i}_{j}" for j in range(len(cols))]
            dup = (raw.select(*[k.alias(n) for k, n in zip(keys, names)])
                   .dropna().groupBy(*names).count().filter("count > 1")
                   .select(*names, F.lit(True).alias(f"_dup{i}")))
            out = out.select("*", *[k.alias(n) for k, n in zip(keys, names)]).join(
                dup, names, "left").drop(*names)
            flags.append(F.when(F.col(f"_dup{i}").isNotNull(),
                                F.array(F.lit("|".join(cols) + ":duplicate")))
                         .otherwise(F.array().cast("array<string>")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != table:
            continue
        parents = ops[parent].select(F.col(pcol).alias(col)).distinct().withColumn(
            f"_ok_{col}", F.lit(True))
        out = out.join(parents, col, "left")
        flags.append(F.when(F.col(col).isNotNull() & F.col(f"_ok_{col}").isNull(),
                            F.array(F.lit(f"{col}:missing_reference")))
                     .otherwise(F.array().cast("array<string>")))
    reasons = F.array_sort(F.array_distinct(F.flatten(F.array(*flags))))
    keep = rows.columns
    return out.select(*keep, reasons.alias("reasons"))


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[Ops, dict[str, DataFrame]]:
    """The clean tables, and the quarantined rows with their ``reasons``, that an ingestion wrote."""
    clean = {t: spark.read.parquet(f"{out_dir}/clean/{t}") for t in OPERATIONAL_TABLES}
    return Ops(clean), {t: spark.read.parquet(f"{out_dir}/quarantine/{t}") for t in OPERATIONAL_TABLES}


def ingest_operational(spark: SparkSession, ops: Ops, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/clean/<table>`` and ``<out_dir>/quarantine/<table>``; return counts."""
    counts = []
    for t in OPERATIONAL_TABLES:
        raw = ops[t]
        rows = current_enrollments(raw) if t == "enrollments" else raw.distinct()
        flagged = _reasons(rows, t, raw, ops).checkpoint()
        bad = F.size("reasons") > 0
        flagged.filter(~bad).drop("reasons").write.mode("errorifexists").parquet(
            f"{out_dir}/clean/{t}")
        flagged.filter(bad).write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{t}")
        counts.append(flagged.agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("long").alias("rows_in"),
            F.sum(F.when(bad, 0).otherwise(1)).cast("long").alias("clean"),
            F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias("quarantined")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.fillna(0, ["clean", "quarantined"])
