"""Scans and sinks.

Operational extracts are read with their declared schemas, never inferred: a
file whose column types disagree fails the read.  Projections are applied
right after the scan so that Parquet reads only the needed columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulametrics.schemas import OPERATIONAL, OPERATIONAL_TABLES, WAREHOUSE


def table_path(root: str, table: str) -> str:
    """Location of a table under a folder: ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str,
               columns: Iterable[str] | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema, optionally projected."""
    schema = schema or OPERATIONAL.get(table) or WAREHOUSE.get(table)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, table))
    if columns is not None:
        df = df.select(*columns)
    return df


class Ops(Mapping):
    """The operational tables of one snapshot, read lazily by name."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> "Ops":
        """A copy with some tables swapped."""
        merged = dict(self._tables)
        merged.update(tables)
        return Ops(merged)


def read_ops(spark: SparkSession, root: str,
             tables: Iterable[str] | None = None) -> Ops:
    """All operational tables (and the change requests, when present) under ``root``."""
    names = list(tables) if tables is not None else OPERATIONAL_TABLES + ["record_changes"]
    return Ops({t: read_table(spark, root, t) for t in names})


def read_partitioned(spark: SparkSession, url: str, table: str, key: str,
                     lower: int, upper: int, parts: int, fetch_size: int = 1000,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Extract a database table in ``parts`` parallel range reads of ``key``.

    Each task reads one key range in batches of ``fetch_size`` rows, so no
    single reader holds the table.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("partitionColumn", key)
              .option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(parts)).option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Iterable[str] | None = None, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> str:
    """Bulk-write a result to a folder (or a JDBC table when ``fmt`` is ``jdbc``)."""
    writer = df.write.mode(mode).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "jdbc":
        writer.save()
    else:
        writer.save(path)
    return path


def empty_tables(spark: SparkSession, layer: str) -> dict[str, DataFrame]:
    """Typed empty tables of the ``operational`` or ``warehouse`` layer.

    The warehouse's ``load_state`` starts with one row: ``mysql_etl`` at
    2000-01-01 00:00:00.
    """
    schemas = OPERATIONAL if layer == "operational" else WAREHOUSE
    out = {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    if layer != "operational":
        out["load_state"] = initial_load_state(spark)
    return out


def initial_load_state(spark: SparkSession) -> DataFrame:
    """The load state's starting row."""
    return spark.createDataFrame(
        [("mysql_etl", dt.datetime(2000, 1, 1))], WAREHOUSE["load_state"])


# Defaults applied to omitted columns when rows are loaded into a table.
_DEFAULTS = {
    "enrollments": {"partial_1": "0.00", "partial_2": "0.00", "partial_3": "0.00",
                    "final_grade": "0.00"},
}


def load_rows(df: DataFrame, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Conform incoming rows to an operational table.

    Columns are cast to the declared types and ordered as the table.  An
    omitted column takes the table's default: grades 0.00, the enrolment date
    the run date, the audit time the run time; otherwise NULL.  An explicit
    NULL stays NULL.
    """
    schema = OPERATIONAL[table]
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        default = _DEFAULTS.get(table, {}).get(f.name)
        if table == "enrollments" and f.name == "enrolled_on":
            value = F.lit(as_of.date())
        elif table == "audit_log" and f.name == "occurred_at":
            value = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f"))
        elif default is not None:
            value = F.lit(default)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)
