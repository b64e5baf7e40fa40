"""The recurring warehouse load as a stream of enrolment versions.

Enrolment versions are read with a declared schema as they arrive; each
micro-batch is merged into the star with ``foreachBatch``:

1. The batch is collapsed to the highest ``change_seq`` per key and compared
   with the per-key state kept next to the star; only versions newer than the
   state change anything, so a late, older version never overwrites a newer
   one and repeated rows are no-ops.
2. Dimensions are refreshed from the static tables, new dates are added,
   the changed enrolments are resolved and merged into the fact with the
   rules of the full refresh.
3. Micro-batch ``b`` reads snapshot ``b`` and writes snapshot ``b + 1`` (with
   ``load_state`` last); facts of untouched years are neither read nor written.  A replayed batch rewrites the same folder from the
   same input, so restarts from the checkpoint neither lose nor double-count.

No state store is needed: the state is an ordinary table in the snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.operators import dimensions as dims_ops
from aulametrics.operators.enrollments import CURRENT_COLUMNS, current_enrollments
from aulametrics.operators.extract import (enrollment_extract, fact_rows, resolve_keys,
                                           unresolved_rows)
from aulametrics.operators.merge import upsert
from aulametrics.plans.store import advance_watermark, read_star, write_facts, write_star_table
from aulametrics.plans.warehouse import FACT_UPDATES, merge_facts
from aulametrics.schemas import ENROLLMENT_KEY, OPERATIONAL
from aulametrics.sources.tables import Ops

STATE = "enrollment_state"


def snapshot_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{n:06d}"


def _read_state(spark: SparkSession, path: str | None) -> DataFrame:
    cols = [f for f in OPERATIONAL["enrollments"].fields if f.name in CURRENT_COLUMNS]
    from pyspark.sql import types as T
    schema = T.StructType(cols)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{STATE}")


def merge_batch(spark: SparkSession, ops: Ops, batch: DataFrame, root: str, batch_id: int
                ) -> str:
    """Merge one micro-batch of enrolment versions into snapshot ``batch_id`` -> ``batch_id + 1``."""
    prev = snapshot_path(root, batch_id) if batch_id > 0 else None
    out = snapshot_path(root, batch_id + 1)
    star = read_star(spark, prev)
    state = _read_state(spark, prev)
    incoming = current_enrollments(batch)
    known = state.select(*ENROLLMENT_KEY, F.col("change_seq").alias("_known"))
    newer = (incoming.join(known, ENROLLMENT_KEY, "left")
             .filter(F.col("_known").isNull() | (F.col("change_seq") > F.col("_known")))
             .drop("_known"))
    newer = newer.checkpoint()
    new_state = upsert(state, newer, ENROLLMENT_KEY,
                       [c for c in CURRENT_COLUMNS if c not in ENROLLMENT_KEY])
    new_state.write.mode("overwrite").parquet(f"{out}/{STATE}")
    dims = {
        "dim_student": dims_ops.load_dim_student(star["dim_student"], ops["students"]),
        "dim_location": dims_ops.load_dim_location(star["dim_location"], ops["schools"],
                                                   ops["regions"]),
        "dim_subject": dims_ops.load_dim_subject(star["dim_subject"], ops["subjects"]),
        "dim_date": dims_ops.load_dim_date(star["dim_date"], newer),
    }
    dims = {name: write_star_table(df, out, name, "overwrite") for name, df in dims.items()}
    extract = enrollment_extract(newer, ops["students"], ops["persons"], ops["schools"])
    resolved = resolve_keys(extract, dims).checkpoint()
    write_facts(merge_facts(star, fact_rows(resolved), FACT_UPDATES), out, star["fact_years"], "overwrite")
    unresolved_rows(resolved).write.mode("overwrite").parquet(f"{out}/unresolved_facts")
    seen = spark.read.parquet(f"{out}/{STATE}").agg(F.max("updated_at")).first()[0]
    stamp = (seen.replace(tzinfo=None) if seen is not None else dt.datetime(2000, 1, 1))
    write_star_table(advance_watermark(star["load_state"], stamp), out, "load_state", "overwrite")
    return out


def start_stream_refresh(spark: SparkSession, ops: Ops, source_dir: str, root: str,
                         checkpoint: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         recursive: bool = False):
    """Start the streaming load; returns the ``StreamingQuery``.

    ``source_dir`` holds enrolment files (those matching ``file_glob``; with
    ``recursive`` also in sub-folders).
    With ``available_now`` the query processes what is there and stops.
    """
    reader = (spark.readStream.schema(OPERATIONAL["enrollments"])
              .option("pathGlobFilter", file_glob))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, ops, batch, root, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest snapshot whose load state is committed."""
    from aulametrics.plans.store import Warehouse
    return Warehouse(spark, root).latest_path()
