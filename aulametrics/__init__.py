"""Academic-performance analytics on Spark.

The package turns school records (regions, schools, people in four roles,
subjects, enrolments with grades, teaching assignments, an audit log and
requested record changes) into a star-schema warehouse, keeps it fresh with
full, incremental and streaming loads, applies validated batches of record
changes, and answers dashboard and reporting questions over whole tables.

Layout:

* ``functions``  column expressions (grades, rates, text folding, calendar)
* ``sources``    declared schemas, readers and writers
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      multi-step jobs that write tables (loads, replays, changes)
* ``streaming``  the Structured Streaming refresh
"""

__version__ = "0.1.0"
