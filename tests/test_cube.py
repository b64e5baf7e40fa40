"""The stored cube against separate groupings of made-up facts, and against reference SQL."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

from aulametrics.jobs import dashboard
from aulametrics.operators.cube import BANDS, CUBE_KEY, LEVELS, ORDERS, performance_cube
from tests.compare import assert_same_rows

SCHEMA = ("student_id long, enrolled_on date, enrolled_year int, semester int, region_id long, school_id long, subject_id long, "
          "age_band string, partial_1 decimal(4,2), partial_2 decimal(4,2), final_grade decimal(4,2), passed int")


def test_equals_one_grouping_per_combination(spark):
    import datetime as dt

    rng, facts = Random(1), []
    for _ in range(400):
        student, school = rng.randrange(25), rng.randrange(5)
        day = dt.date(rng.choice([2023, 2024]), rng.choice([1, 8]), rng.randrange(1, 5))
        p1, p2, final = (Decimal(rng.randrange(400, 800)) / 100 for _ in range(3))
        facts.append((student, day, day.year, 1 if day.month <= 6 else 2, school // 2, school, rng.randrange(4),
                      "ab"[student % 2], p1, p2, final, int(final >= 6)))
    expected = {}
    for level, band in product(LEVELS, BANDS):
        groups = defaultdict(list)
        for f in facts:
            values = dict(zip(CUBE_KEY, f[2:8]))
            groups[tuple(values[c] if c in level + band else None for c in CUBE_KEY)].append(f)
        for key, rows in groups.items():
            mean = (sum(r[10] for r in rows) / len(rows)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            rate = (Decimal(100 * sum(r[11] for r in rows)) / len(rows)).quantize(Decimal("0.1"), ROUND_HALF_UP)
            expected[key] = (len(rows), len({r[0] for r in rows}), mean, rate, len({r[0] for r in rows if r[8] < 6 and r[9] < 6}))
    table = spark.createDataFrame(facts, SCHEMA)
    found = performance_cube(table).collect()
    assert len(found) == len(expected) and {tuple(r)[:6]: tuple(r)[6:] for r in found} == expected
    assert performance_cube(table.limit(0)).count() == 0


def test_each_order_is_sorted_once(spark):
    plan = performance_cube(spark.createDataFrame([], SCHEMA), 1)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == len(ORDERS)


def test_every_combination_starts_a_sort_order():
    assert len(LEVELS) * len(BANDS) == 36
    assert all(any(set(o[:len(level)]) == set(level) for o in ORDERS) for level in LEVELS)


def test_matches_reference_sql_and_the_dashboard(spark, duck, sf001):
    cube = dashboard.performance_cube(spark, sf001)
    assert_same_rows(cube, duck, dashboard.PERFORMANCE_CUBE_SQL)
    total = cube.where(" AND ".join(f"{c} IS NULL" for c in CUBE_KEY)).first()
    assert total[7:10] == tuple(dashboard.kpis(spark, sf001).first())
