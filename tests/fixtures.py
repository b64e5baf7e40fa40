"""A seven-student school fixture whose dashboard figures are known by hand.

Names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from aulametrics.schemas import OPERATIONAL, OPERATIONAL_TABLES
from aulametrics.sources.tables import Ops

D = dt.date
G = decimal.Decimal
T0 = dt.datetime(2026, 1, 10, 12, 0, 0)


def g(v):
    return None if v is None else G(v)


def edge_rows() -> dict[str, list[tuple]]:
    enrol = [
        (1, 1, 1, D(2024, 6, 30), D(2024, 12, 15), "6.00", "6.00", "5.99"),
        (2, 1, 1, D(2024, 7, 1), D(2025, 1, 10), "6.00", "5.99", "5.99"),
        (3, 2, 1, D(2024, 7, 1), None, "5.00", "5.00", "10.00"),
        (2, 1, 2, D(2025, 1, 10), D(2026, 1, 5), "8.00", "9.00", "10.00"),
        (4, 3, 1, D(2025, 1, 10), None, "0.00", "0.00", "0.00"),
        (5, 2, 1, D(2025, 1, 10), None, "9.00", None, "9.00"),
        (6, 2, 1, D(2025, 7, 1), None, "7.00", "7.00", "7.50"),
    ]
    enrollments = [(s, sub, lvl, e, c, g(p1), g(p2), g(p3), None, T0, i + 1)
                   for i, (s, sub, lvl, e, c, p1, p2, p3) in enumerate(enrol)]
    students = [(1, "A-001", 15), (2, "A-002", 16), (3, "B-003", 18), (4, "C-004", 19),
                (5, "C-005", 21), (6, "B-006", 22), (7, "A-007", 20)]
    school_of = {1: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 2, 7: 1, 8: 1, 9: 1, 10: 1, 11: 1}
    names = {8: "José Muñoz", 9: "Ana Pérez", 10: "Luis Gómez", 11: "Eva Ruiz"}
    persons = [(pid, names.get(pid, f"Alumno {pid}"), None if pid % 2 else "", sch)
               for pid, sch in school_of.items()]
    return {
        "regions": [(1, "North"), (2, "South")],
        "schools": [(1, "Alpha", 1), (2, "Beta", 1), (3, "Gamma", 2), (4, "Omega", 2)],
        "subjects": [(1, "Álgebra"), (2, "Física"), (3, "Física"), (4, "Redes")],
        "persons": persons,
        "students": students,
        "teachers": [(8, "T-08", "Tiempo completo"), (9, "T-09", "Por asignatura")],
        "registrars": [(10, "G-10", "gestor10@example.test")],
        "directors": [(11, "D-11", "Director general")],
        "enrollments": enrollments,
        "teaching": [(8, 2)],
        "audit_log": [],
        "record_changes": [],
    }


def make_ops(spark, rows: dict[str, list[tuple]] | None = None) -> Ops:
    rows = rows or edge_rows()
    return Ops({t: spark.createDataFrame(rows.get(t, []), OPERATIONAL[t])
                for t in OPERATIONAL_TABLES + ["record_changes"]})


def change(change_id, kind, actor_id, batch_id=1, **fields):
    """One change request row (made up for the tests)."""
    names = [f.name for f in OPERATIONAL["record_changes"].fields]
    base = {"change_id": change_id, "batch_id": batch_id, "actor_id": actor_id, "kind": kind,
            "requested_at": T0}
    base.update(fields)
    return tuple(base.get(n) for n in names)
