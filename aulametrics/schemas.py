"""Declared schemas, keys and rules of the operational and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()
GRADE = T.DecimalType(4, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Operational (source) tables, as the extracts deliver them.
OPERATIONAL: dict[str, T.StructType] = {
    "regions": _schema(("region_id", L), ("region_name", S)),
    "schools": _schema(("school_id", L), ("school_name", S), ("region_id", L)),
    "subjects": _schema(("subject_id", L), ("subject_name", S)),
    "persons": _schema(("person_id", L), ("full_name", S), ("photo_url", S), ("school_id", L)),
    "students": _schema(("person_id", L), ("student_no", S), ("age", I)),
    "teachers": _schema(("person_id", L), ("employee_no", S), ("contract_type", S)),
    "registrars": _schema(("person_id", L), ("employee_no", S), ("email", S)),
    "directors": _schema(("person_id", L), ("employee_no", S), ("title", S)),
    "enrollments": _schema(
        ("student_id", L), ("subject_id", L), ("semester_level", I), ("enrolled_on", D),
        ("completed_on", D), ("partial_1", GRADE), ("partial_2", GRADE), ("partial_3", GRADE),
        ("final_grade", GRADE), ("updated_at", TS), ("change_seq", L)),
    "teaching": _schema(("teacher_id", L), ("subject_id", L)),
    "audit_log": _schema(
        ("operation_id", L), ("registrar_id", L), ("entity", S), ("entity_id", L),
        ("action", S), ("occurred_at", TS)),
    "record_changes": _schema(
        ("change_id", L), ("batch_id", L), ("actor_id", L), ("kind", S), ("target_id", L),
        ("subject_id", L), ("old_subject_id", L), ("semester_level", I), ("enrolled_on", D),
        ("full_name", S), ("student_no", S), ("employee_no", S), ("contract_type", S),
        ("age", I), ("photo_url", S), ("partial_1", GRADE), ("partial_2", GRADE),
        ("partial_3", GRADE), ("requested_at", TS)),
}

# Tables that make up the operational layer (record_changes is an input to it).
OPERATIONAL_TABLES = ["regions", "schools", "subjects", "persons", "students", "teachers",
                      "registrars", "directors", "enrollments", "teaching", "audit_log"]

ENROLLMENT_KEY = ["student_id", "subject_id", "enrolled_on"]
GRADES = ["partial_1", "partial_2", "partial_3", "final_grade"]
PARTIALS = ["partial_1", "partial_2", "partial_3"]

# Primary keys of the operational tables.
PRIMARY_KEYS: dict[str, list[str]] = {
    "regions": ["region_id"], "schools": ["school_id"], "subjects": ["subject_id"],
    "persons": ["person_id"], "students": ["person_id"], "teachers": ["person_id"],
    "registrars": ["person_id"], "directors": ["person_id"], "enrollments": ENROLLMENT_KEY,
    "teaching": ["teacher_id", "subject_id"], "audit_log": ["operation_id"],
}

# Columns that must be unique besides the primary key; compared folded.
UNIQUE_VALUES: dict[str, list[str]] = {
    "students": ["student_no"], "teachers": ["employee_no"],
    "registrars": ["employee_no", "email"], "directors": ["employee_no"],
}

# Columns allowed to be NULL; every other operational column is NOT NULL.
NULLABLE = {"photo_url", "employee_no", "completed_on", "partial_1", "partial_2",
            "partial_3", "final_grade"}

# Maximum string lengths in characters, per column name.
MAX_LENGTH = {
    "region_name": 100, "school_name": 150, "full_name": 200, "photo_url": 255,
    "employee_no": 15, "student_no": 15, "title": 100, "email": 150,
    "contract_type": 50, "subject_name": 100,
}

# Allowed audit codes: entities, then actions.
AUDIT_ENTITIES = ["ALUMNO", "PROFESOR", "MATERIA"]
AUDIT_ACTIONS = ["ALTA", "BAJA", "MODIFICAR_DATOS", "ASIGNAR_MATERIA"]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("schools", "region_id", "regions", "region_id"),
    ("persons", "school_id", "schools", "school_id"),
    ("students", "person_id", "persons", "person_id"),
    ("teachers", "person_id", "persons", "person_id"),
    ("registrars", "person_id", "persons", "person_id"),
    ("directors", "person_id", "persons", "person_id"),
    ("enrollments", "student_id", "students", "person_id"),
    ("enrollments", "subject_id", "subjects", "subject_id"),
    ("teaching", "teacher_id", "teachers", "person_id"),
    ("teaching", "subject_id", "subjects", "subject_id"),
    ("audit_log", "registrar_id", "registrars", "person_id"),
]

# Warehouse (star) tables.
WAREHOUSE: dict[str, T.StructType] = {
    "dim_student": _schema(("student_sk", L), ("student_id", L), ("student_no", S),
                           ("age", I), ("age_band", S)),
    "dim_location": _schema(("location_sk", L), ("school_id", L), ("school_name", S),
                            ("region_name", S)),
    "dim_subject": _schema(("subject_sk", L), ("subject_id", L), ("subject_name", S)),
    "dim_date": _schema(("date_sk", L), ("date", D), ("day", I), ("month", I),
                        ("month_name", S), ("quarter", I), ("semester", I), ("year", I)),
    "fact_performance": _schema(
        ("fact_id", L), ("student_sk", L), ("location_sk", L), ("subject_sk", L),
        ("enrolled_sk", L), ("completed_sk", L), ("partial_1", GRADE), ("partial_2", GRADE),
        ("partial_3", GRADE), ("final_grade", GRADE), ("passed", I), ("enrolled_year", I)),
    # For each year of enrolment, the load that last wrote its facts, and their largest id.
    "fact_years": _schema(("enrolled_year", I), ("load", S), ("last_id", L)),
    "load_state": _schema(("process_name", S), ("last_processed", NTZ)),
}

STAR_TABLES = ["dim_student", "dim_location", "dim_subject", "dim_date", "fact_performance"]
FACT_KEY = ["student_sk", "subject_sk", "enrolled_sk"]
LOAD_PROCESS = "mysql_etl"
INITIAL_WATERMARK = "2000-01-01 00:00:00"

# Columns of a fact joined to its dimensions, as reports and checks show it.
STAR_VIEW_COLUMNS = [
    "fact_id", "student_id", "subject_id", "enrolled_on", "school_id", "school_name",
    "region_name", "subject_name", "student_no", "age_band", "completed_on", "enrolled_year",
    "partial_1", "partial_2", "partial_3", "final_grade", "passed",
]
