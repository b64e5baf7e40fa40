"""Results per teacher on made-up facts."""

from decimal import Decimal

from aulametrics.operators.analytics import STUDENT_BLOCK, teacher_pass_rates


def test_students_at_risk_count_once_per_teacher(spark):
    low, high = Decimal("5.00"), Decimal("9.00")
    far = 3 * STUDENT_BLOCK
    facts = [(1, 1, low), (1, 2, low), (far, 1, low), (far, 2, low), (far + 1, 2, low), (2, 1, high), (1, 1, low), (5, 3, high)]
    star = spark.createDataFrame([(s, sub, g, g, g, g, int(g > 6)) for s, sub, g in facts],
                                 "student_sk long, subject_id long, partial_1 decimal(4,2), partial_2 decimal(4,2), "
                                 "partial_3 decimal(4,2), final_grade decimal(4,2), passed int")
    teaching = spark.createDataFrame([(10, 1), (10, 2), (11, 1), (12, 3), (12, 99), (11, 1), (None, 1)], "teacher_id long, subject_id long")
    rates = teacher_pass_rates(star, teaching)
    assert {r.teacher_id: (r.subjects, r.facts, r.at_risk) for r in rates.collect()} == {
        10: (2, 7, 3), 11: (1, 4, 2), 12: (1, 1, 0), None: (1, 4, 0)}
    # no set of students is kept for each teacher
    assert "bitmap" not in rates._jdf.queryExecution().toString()
    assert teacher_pass_rates(star.limit(0), teaching).count() == 0
