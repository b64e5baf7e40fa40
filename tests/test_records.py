"""Closing records, loading a new database, portal pages and searches."""

import random

import pytest

from aulametrics.functions.text import fold
from aulametrics.operators.closing import mark_closed, target_keys
from aulametrics.operators.quality import check_references
from aulametrics.operators.search import search_names
from aulametrics.plans.ingest import ingest_operational, read_ingested
from aulametrics.plans.seed import seed_database
from aulametrics.schemas import FOREIGN_KEYS, OPERATIONAL, OPERATIONAL_TABLES, PRIMARY_KEYS
from aulametrics.session import new_run_dir
from tests.compare import spark_rows
from tests.fixtures import T0, edge_rows, make_ops


def dependants(rows, table, key):
    """Rows of each table that go with the row of ``table`` under ``key``, found by a plain walk."""
    names = {t: [f.name for f in OPERATIONAL[t].fields] for t in OPERATIONAL_TABLES}
    gone = {t: {i for i, r in enumerate(rows[t]) if t == table and tuple(r[names[t].index(k)] for k in PRIMARY_KEYS[t]) == key}
            for t in OPERATIONAL_TABLES}
    while True:
        before = sum(map(len, gone.values()))
        for child, column, parent, parent_column in FOREIGN_KEYS:
            lost = {rows[parent][i][names[parent].index(parent_column)] for i in gone[parent]}
            gone[child] |= {i for i, r in enumerate(rows[child]) if r[names[child].index(column)] in lost}
        if before == sum(map(len, gone.values())):
            return {t: len(g) for t, g in gone.items()}


@pytest.mark.parametrize("table", OPERATIONAL_TABLES)
def test_closing_takes_all_dependants(spark, table):
    rows = edge_rows()
    rows["audit_log"] = [(1, 10, "ALUMNO", 1, "ALTA", T0), (2, 99, "MATERIA", 1, "ALTA", T0)]
    rows["enrollments"] += rows["enrollments"][:1]
    first = dict(zip([f.name for f in OPERATIONAL[table].fields], rows[table][0]))
    key = tuple(first[k] for k in PRIMARY_KEYS[table])
    ops = make_ops(spark, rows)
    marked = mark_closed(ops, target_keys(ops["persons"], [(table, *key), (table, *key)]))
    assert {t: df.where("closed").count() for t, df in marked.items()} == dependants(rows, table, key)
    assert {t: df.count() for t, df in marked.items()} == {t: len(rows[t]) for t in OPERATIONAL_TABLES}
    left = {t: df.where("not closed").drop("closed") for t, df in marked.items()}
    assert [(r.table_name, r.missing_id) for r in check_references(left).collect()] == [("audit_log", 99)]


def seeded(spark, rows):
    out = new_run_dir(spark, "seed-test")
    ingest_operational(spark, make_ops(spark, rows), out)
    return seed_database(spark, *read_ingested(spark, out), out), out


def test_a_new_database_has_its_own_ids_and_no_dangling_rows(spark):
    rows = edge_rows()
    rows["persons"] = [(p, n, None if p == 3 else photo, 77 if p == 2 else school) for p, n, photo, school in rows["persons"]]
    rows["audit_log"] = [(5, 10, "ALUMNO", 1, "ALTA", T0), (7, 10, "ALUMNO", 2, "ALTA", T0), (9, 10, "MATERIA", 3, "BAJA", T0),
                         (11, 10, "OTRO", 3, "BAJA", T0)]
    database, out = seeded(spark, rows)
    assert check_references(database).count() == 0
    # Person 2 names an unknown school, so they and their rows stay out and the others move up.
    people = [1, *range(3, 12)]
    assert {tuple(r) for r in spark.read.parquet(f"{out}/ids/persons").collect()} == {(old, new) for new, old in enumerate(people, 1)}
    assert sorted((r.student_id, r.subject_id, str(r.enrolled_on)) for r in database["enrollments"].collect()) == sorted(
        (people.index(s) + 1, sub, str(day)) for s, sub, _, day, *_ in rows["enrollments"] if s != 2)
    assert {(r.operation_id, r.registrar_id, r.entity, r.entity_id) for r in database["audit_log"].collect()} == {
        (1, 9, "ALUMNO", 1), (2, 9, "ALUMNO", None), (3, 9, "MATERIA", 3)}
    kept_out = {t: sorted((r[0], r.reasons) for r in spark.read.parquet(f"{out}/not_loaded/{t}").collect()) for t in OPERATIONAL_TABLES}
    assert kept_out["persons"] == [(2, ["school_id:missing_reference"])]
    assert kept_out["students"] == [(2, ["person_id:parent_not_loaded"])]
    assert kept_out["enrollments"] == [(2, ["student_id:parent_not_loaded"])] * 2
    assert kept_out["audit_log"] == [(11, ["entity:not_allowed"])]

    again, _ = seeded(spark, {t: random.Random(3).sample(r, len(r)) for t, r in rows.items()})
    assert all(spark_rows(again[t]) == spark_rows(database[t]) for t in OPERATIONAL_TABLES)


def test_searches_equal_a_comparison_of_all_names(spark):
    names = ["José Muñoz", "ana  pérez", "Ana", "Luis_Gómez 100%", "Xi", "", "Mariana Lopez\\Diaz"]
    people = spark.createDataFrame([(i, f"T-{i}" if i % 2 else None, n, i % 3) for i, n in enumerate(names)],
                                   "teacher_id long, employee_no string, full_name string, school_id long")
    terms = ["ana", "ANA", "é", "mu%oz", "m__oz", "_", "__", "%", "", "a  p", "t-1", "lopez\\d", "zzz", "ana perez", None, "%xi_", "100%"]
    found = search_names(spark.createDataFrame([(t,) for t in terms * 2], "term string"), people)
    every = people.collect()
    folded = {r[0]: r[1] for r in spark.createDataFrame([(t,) for t in {*terms, *names} if t is not None], "t string").select("t", fold("t")).collect()}

    def like(text, pattern):
        if not pattern:
            return not text
        if pattern[0] == "%":
            return any(like(text[i:], pattern[1:]) for i in range(len(text) + 1))
        return bool(text) and pattern[0] in ("_", text[0]) and like(text[1:], pattern[1:])

    expected = {(t, r.teacher_id) for t in terms if t is not None for r in every
                if (r.employee_no or "").lower() == folded[t] != "" or like(folded[r.full_name], f"%{folded[t]}%")}
    rows = found.collect()
    assert {(r.term, r.teacher_id) for r in rows} == expected and len(rows) == len(expected)
