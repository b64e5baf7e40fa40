"""A star schema stored as Parquet snapshots under one folder.

Every load writes a new snapshot ``<root>/<nnnnnn>/<table>`` and
writes ``load_state`` last; a snapshot counts only once its ``load_state`` is
committed.  Facts lie beside the snapshots, under
``<root>/facts/load=<nnnnnn>/enrolled_year=<year>``: a load writes only the years it
touches, and its ``fact_years`` table says which load holds each of the others.
Readers always take the newest committed snapshot, so a failed or half-written load
is never seen, and a rerun simply writes the next snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.schemas import LOAD_PROCESS, STAR_TABLES, WAREHOUSE
from aulametrics.sources.tables import initial_load_state

SNAPSHOT_TABLES = [t for t in STAR_TABLES if t != "fact_performance"] + ["fact_years", "load_state"]


class Warehouse:
    """Snapshots of the star under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def snapshots(self) -> list[int]:
        """Committed snapshot numbers, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "load_state/_SUCCESS")
            if name.isdigit() and fs.exists(marker):
                out.append(int(name))
        return sorted(out)

    def snapshot_path(self, n: int) -> str:
        return f"{self.root}/{n:06d}"

    def latest_path(self) -> str | None:
        snaps = self.snapshots()
        return self.snapshot_path(snaps[-1]) if snaps else None

    def next_path(self) -> str:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        used = [0]
        if fs.exists(root):
            used += [int(s.getPath().getName()) for s in fs.listStatus(root)
                     if s.getPath().getName().isdigit()]
        return self.snapshot_path(max(used) + 1)

    def read(self, path: str | None = None) -> dict[str, DataFrame]:
        """Tables of a snapshot (the newest by default); typed empty tables if none."""
        path = path or self.latest_path()
        return read_star(self.spark, path)


def read_star(spark: SparkSession, path: str | None) -> dict[str, DataFrame]:
    """The star tables stored under ``path``; typed empty tables when ``path`` is None."""
    if path is None:
        out = {t: spark.createDataFrame([], WAREHOUSE[t]) for t in [*STAR_TABLES, "fact_years"]}
        out["load_state"] = initial_load_state(spark)
        return out
    out = {t: spark.read.schema(WAREHOUSE[t]).parquet(f"{path}/{t}") for t in SNAPSHOT_TABLES}
    return out | {"fact_performance": _read_facts(path, out["fact_years"])}


def _place(path: str) -> tuple[str, str]:
    """Folder of all facts, and name of the load, for the snapshot at ``path``."""
    root, load = path.rstrip("/").rsplit("/", 1)
    return f"{root}/facts", load


def _read_facts(path: str, years: DataFrame) -> DataFrame:
    spark, schema, facts = years.sparkSession, WAREHOUSE["fact_performance"], _place(path)[0]
    folders = [f"{facts}/load={r['load']}/enrolled_year={r['enrolled_year']}" for r in years.collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", facts).parquet(*folders).select(*schema.names)


def write_star_table(df: DataFrame, path: str, table: str, mode: str = "errorifexists") -> DataFrame:
    """Write a dimension or state table into a snapshot folder and read it back (cutting lineage)."""
    schema = WAREHOUSE[table]
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(mode).parquet(f"{path}/{table}")
    return df.sparkSession.read.schema(schema).parquet(f"{path}/{table}")


def write_facts(df: DataFrame, path: str, years: DataFrame, mode: str = "errorifexists") -> None:
    """Write the facts of the years a load touches; ``years`` says where the previous snapshot has the others."""
    schema, (facts, load) = WAREHOUSE["fact_performance"], _place(path)
    folder = f"{facts}/load={load}"
    (df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
     .write.mode(mode).partitionBy("enrolled_year").parquet(folder))
    written = (df.sparkSession.read.schema(schema).parquet(folder).groupBy("enrolled_year")
               .agg(F.lit(load).alias("load"), F.max("fact_id").alias("last_id")))
    others = years.join(written, "enrolled_year", "left_anti")
    write_star_table(others.unionByName(written).coalesce(1), path, "fact_years", mode)


def advance_watermark(state: DataFrame, as_of: dt.datetime,
                      process: str = LOAD_PROCESS) -> DataFrame:
    """Set a process's last-load time to ``as_of``; other processes are untouched."""
    others = state.filter(F.col("process_name") != F.lit(process))
    row = state.sparkSession.createDataFrame([(process, as_of)], WAREHOUSE["load_state"])
    return others.unionByName(row)


def last_processed(state: DataFrame, process: str = LOAD_PROCESS) -> dt.datetime:
    """A process's last-load time; 2000-01-01 when it has none."""
    row = state.filter(F.col("process_name") == process).agg(F.max("last_processed")).first()
    return row[0] if row and row[0] is not None else dt.datetime(2000, 1, 1)
