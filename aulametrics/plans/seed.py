"""Bulk load of the operational extracts into a new database that gives its own ids.

Tables are loaded parents first.  A row is loaded if it is clean and every row that
its foreign keys name has been loaded, so one rejected record keeps out all that
depends on it.  New ids number the loaded rows in the order of their old ids and are
carried into every child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.operators.closing import parents_first
from aulametrics.operators.keys import assign_keys
from aulametrics.schemas import FOREIGN_KEYS
from aulametrics.sources.tables import Ops, empty_tables, load_rows, write_table

#: Tables whose rows get new ids; role rows share their person's.
RENUMBERED = {"regions": "region_id", "schools": "school_id", "subjects": "subject_id", "persons": "person_id",
              "audit_log": "operation_id"}
#: Table that an audited entity belongs to.
ENTITY_TABLES = {"ALUMNO": "persons", "PROFESOR": "persons", "MATERIA": "subjects"}


def _follow_entities(audit: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Audit rows whose entity has its new id, or NULL if that record was not loaded."""
    for table in ("persons", "subjects"):
        names = [e for e, t in ENTITY_TABLES.items() if t == table]
        known = ids[table].select(F.col("old_id").alias("entity_id"), F.col("new_id").alias(f"new_{table}"),
                                  F.explode(F.array(*map(F.lit, names))).alias("entity"))
        audit = audit.join(known, ["entity", "entity_id"], "left")
    return audit.withColumn("entity_id", F.coalesce("new_persons", "new_subjects")).drop("new_persons", "new_subjects")


def seed_database(spark: SparkSession, clean: Ops, rejected: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Load ``clean`` rows into an empty database under ``out_dir``; return its tables.

    Writes ``tables/<table>``, ``ids/<table>`` (old_id and new_id of renumbered rows)
    and ``not_loaded/<table>``: the ``rejected`` rows with their reasons, and clean
    rows whose parent was not loaded.  Text and NULLs stay as they are.
    """
    database, ids = empty_tables(spark, "operational"), {}
    for table in parents_first():
        rows, missing = clean[table], []
        for child, column, parent, _ in FOREIGN_KEYS:
            if child == table:
                known = ids[parent].select(F.col("old_id").alias(column), F.col("new_id").alias(f"new_{column}"))
                rows = rows.join(known, column, "left")
                missing.append(column)
        lacks = F.array_compact(F.array(*(F.when(F.col(f"new_{c}").isNull(), F.lit(f"{c}:parent_not_loaded")) for c in missing))
                                ) if missing else F.array().cast("array<string>")
        rows = rows.withColumn("reasons", lacks).checkpoint()
        orphans = rows.where(F.size("reasons") > 0).drop(*(f"new_{c}" for c in missing))
        write_table(rejected[table].unionByName(orphans), f"{out_dir}/not_loaded/{table}")

        loaded = rows.where(F.size("reasons") == 0).drop("reasons")
        if table in RENUMBERED:
            loaded = assign_keys(loaded, [RENUMBERED[table]], "new_id").checkpoint()
        if table in RENUMBERED or "person_id" in missing:
            key = RENUMBERED.get(table, "person_id")
            write_table(loaded.select(F.col(key).alias("old_id"), F.col("new_id" if table in RENUMBERED else "new_person_id").alias("new_id")),
                        f"{out_dir}/ids/{table}")
            ids[table] = spark.read.parquet(f"{out_dir}/ids/{table}")
        if table == "audit_log":
            loaded = _follow_entities(loaded, ids)
        new = {c: F.col(f"new_{c}") for c in missing} | ({RENUMBERED[table]: F.col("new_id")} if table in RENUMBERED else {})
        write_table(database[table].unionByName(load_rows(loaded.withColumns(new), table)), f"{out_dir}/tables/{table}")
        database[table] = spark.read.parquet(f"{out_dir}/tables/{table}")
    return database
