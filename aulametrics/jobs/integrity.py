"""Integrity and access jobs over the operational tables and the change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulametrics.jobs.common import fold_sql, ops_of
from aulametrics.operators import access, quality
from aulametrics.operators.keys import spread
from aulametrics.schemas import (AUDIT_ACTIONS, AUDIT_ENTITIES, ENROLLMENT_KEY, FOREIGN_KEYS, MAX_LENGTH,
                                 NULLABLE, OPERATIONAL, PRIMARY_KEYS, UNIQUE_VALUES)


def check_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_values(ops_of(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(ops_of(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_references(ops_of(spark, root))


def school_guard(spark: SparkSession, root: str) -> DataFrame:
    o = ops_of(spark, root)
    return access.school_guard(o["record_changes"], o["persons"])


def check_permissions(spark: SparkSession, root: str) -> DataFrame:
    o = ops_of(spark, root)
    return access.check_permissions(spark, o["record_changes"], o)


def role_view(spark: SparkSession, root: str) -> DataFrame:
    o = ops_of(spark, root)
    keys = o["enrollments"].select(*ENROLLMENT_KEY)
    return access.role_view(o, spread(keys, "student_id", keys.count()).distinct())


# Reference SQL of the jobs above, generated from the same rule tables.
def _check_values_sql() -> str:
    parts = []
    for t in quality.VALUE_CHECKED:
        rid = ("concat_ws('|', student_id, subject_id, strftime(enrolled_on, '%Y-%m-%d'))"
               if t == "enrollments" else f"CAST({OPERATIONAL[t].fields[0].name} AS VARCHAR)")
        for f in OPERATIONAL[t].fields:
            c = f.name
            if c not in NULLABLE:
                parts.append(f"SELECT '{t}', {rid}, '{c}', 'not_null' FROM {t} WHERE {c} IS NULL")
            if c in MAX_LENGTH:
                parts.append(f"SELECT '{t}', {rid}, '{c}', 'too_long' FROM {t} "
                             f"WHERE length({c}) > {MAX_LENGTH[c]}")
            if t == "audit_log" and c in ("entity", "action"):
                codes = ", ".join(f"'{v}'" for v in
                                  (AUDIT_ENTITIES if c == "entity" else AUDIT_ACTIONS))
                parts.append(f"SELECT '{t}', {rid}, '{c}', 'not_allowed' FROM {t} "
                             f"WHERE {c} NOT IN ({codes})")
    body = "\nUNION\n".join(parts)
    return ("SELECT DISTINCT * FROM (\n" + body +
            "\n) AS v(table_name, row_id, column_name, rule)")


def _check_unique_sql() -> str:
    parts = []
    for t in quality.UNIQUE_CHECKED:
        cols = PRIMARY_KEYS[t]
        text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(f"SELECT '{t}', '{'|'.join(cols)}', min({text}), count(*) FROM {t} "
                     f"WHERE {notnull} GROUP BY {', '.join(cols)} HAVING count(*) > 1")
        for c in UNIQUE_VALUES.get(t, []):
            parts.append(f"SELECT '{t}', '{c}', min({c}), count(*) FROM {t} WHERE {c} IS NOT NULL "
                         f"GROUP BY {fold_sql(c)} HAVING count(*) > 1")
    return ("SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) +
            "\n) AS v(table_name, key_name, key_value, rows)")


def _check_references_sql() -> str:
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        rows = ("(SELECT DISTINCT ON (change_seq) * FROM enrollments)" if child == "enrollments"
                else f"(SELECT DISTINCT * FROM {child})")
        parts.append(f"SELECT '{child}', '{col}', {col}, count(*) FROM {rows} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent}) "
                     f"GROUP BY {col}")
    return ("SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) +
            "\n) AS v(table_name, column_name, missing_id, rows)")


CHECK_VALUES_SQL = _check_values_sql()
CHECK_UNIQUE_SQL = _check_unique_sql()
CHECK_REFERENCES_SQL = _check_references_sql()

SCHOOL_GUARD_SQL = """
SELECT c.change_id, coalesce(a.school_id = t.school_id, false) AS allowed
FROM (SELECT DISTINCT ON (change_id) * FROM record_changes
      WHERE target_id IS NOT NULL AND kind IN ('update_student', 'move_enrollment',
            'add_enrollment', 'update_teacher', 'reassign_teaching', 'delete_student',
            'delete_teacher')) c
LEFT JOIN persons a ON a.person_id = c.actor_id
LEFT JOIN persons t ON t.person_id = c.target_id"""


def _check_permissions_sql() -> str:
    grants = ", ".join(f"('{r}', '{t}', '{a}')" for r, t, a in access.GRANTS)
    needs = ", ".join(f"('{k}', '{t}', '{a}')" for k, t, a in access.NEEDS)
    roles = " UNION ".join(f"SELECT person_id, '{r}' AS role FROM {t}"
                           for t, r in access.ROLE_TABLES.items())
    return f"""
WITH grants(role, tbl, action) AS (VALUES {grants}),
needs(kind, tbl, action) AS (VALUES {needs}),
roles AS ({roles}),
c AS (SELECT DISTINCT ON (change_id) change_id, actor_id, kind FROM record_changes),
ok AS (SELECT c.change_id FROM c JOIN roles r ON r.person_id = c.actor_id
       WHERE EXISTS (SELECT 1 FROM needs n WHERE n.kind = c.kind)
         AND NOT EXISTS (SELECT 1 FROM needs n WHERE n.kind = c.kind AND NOT EXISTS (
             SELECT 1 FROM grants g WHERE g.role = r.role AND g.tbl = n.tbl
                                      AND g.action = n.action)))
SELECT change_id, change_id IN (SELECT change_id FROM ok) AS allowed FROM c"""


CHECK_PERMISSIONS_SQL = _check_permissions_sql()
