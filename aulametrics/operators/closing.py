"""Deletion of any operational records with everything that depends on them."""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.schemas import FOREIGN_KEYS, OPERATIONAL, OPERATIONAL_TABLES, PRIMARY_KEYS


def parents_first() -> list[str]:
    """The operational tables in an order in which every table follows those that it names."""
    graph = {t: sorted({parent for child, _, parent, _ in FOREIGN_KEYS if child == t}) for t in OPERATIONAL_TABLES}
    return list(TopologicalSorter(graph).static_order())


def mark_closed(ops: Mapping[str, DataFrame], targets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table with a column ``closed``: rows that are targets or name a closed row, at any distance.

    ``targets`` holds primary keys by table; keys that no row has close nothing.  A
    parent that never existed closes nothing either.  Rows stay as stored, copies and
    old versions included.
    """
    marked: dict[str, DataFrame] = {}
    for table in parents_first():
        rows, closed = ops[table], F.lit(False)

        def met(rows: DataFrame, keys: DataFrame, on: list[str], flag: str) -> tuple[DataFrame, Column]:
            known = keys.select(*(F.col(k).alias(f"{flag}_{k}") for k in on)).distinct().withColumn(flag, F.lit(True))
            same = [F.col(k) == F.col(f"{flag}_{k}") for k in on]
            return rows.join(known, same, "left").drop(*(f"{flag}_{k}" for k in on)), F.col(flag).isNotNull()

        flags = []
        if table in targets:
            rows, hit = met(rows, targets[table], PRIMARY_KEYS[table], "is_target")
            closed, flags = closed | hit, [*flags, "is_target"]
        for child, column, parent, parent_column in FOREIGN_KEYS:
            if child == table:
                keys = marked[parent].where("closed").select(F.col(parent_column).alias(column))
                rows, hit = met(rows, keys, [column], f"lost_{column}")
                closed, flags = closed | hit, [*flags, f"lost_{column}"]
        marked[table] = rows.withColumn("closed", closed).drop(*flags).checkpoint()
    return marked


def target_keys(like: DataFrame, targets: list[tuple]) -> dict[str, DataFrame]:
    """Primary keys by table from a short list of (table, key value, ...)."""
    keys: dict[str, list[tuple]] = {}
    for table, *key in targets:
        keys.setdefault(table, []).append(tuple(key))
    types = {t: {f.name: f for f in OPERATIONAL[t].fields} for t in keys}
    schemas = {t: ", ".join(f"{k} {types[t][k].dataType.simpleString()}" for k in PRIMARY_KEYS[t]) for t in keys}
    return {t: like.sparkSession.createDataFrame(rows, schemas[t]) for t, rows in keys.items()}
