"""Grades, pass flags and exactly rounded means and rates.

Means and rates are computed from integer sums so that they round exactly:
``avg`` on decimals rounds twice and doubles misround (23 passes in 80 is
28.75 %, which must show as 28.8).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulametrics.schemas import PARTIALS

PASS_MARK = "6.00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def final_grade(p1: Column | str = "partial_1", p2: Column | str = "partial_2",
                p3: Column | str = "partial_3") -> Column:
    """Mean of the three partials, rounded half away from zero to two decimals.

    NULL when any partial is NULL.  The sum of three ``decimal(4,2)`` values
    divided by 3 is exact to well beyond the third decimal, so one decimal
    ``round`` (half up) gives the exact result.
    """
    total = _col(p1) + _col(p2) + _col(p3)
    return F.round(total / F.lit(3), 2).cast("decimal(4,2)")


def passed(grade: Column | str = "final_grade", mark: str = PASS_MARK) -> Column:
    """1 when the grade reaches the pass mark, else 0 (NULL counts as failed)."""
    return F.when(_col(grade) >= F.lit(mark).cast("decimal(4,2)"), 1).otherwise(0)


def fill_grades(df, columns=("partial_1", "partial_2", "partial_3", "final_grade")):
    """Replace NULL by 0.00 in each grade column separately; the final is not recomputed."""
    zero = F.lit(0).cast("decimal(4,2)")
    return df.withColumns({c: F.coalesce(F.col(c), zero) for c in columns})


def hundredths(c: Column | str) -> Column:
    """A ``decimal(4,2)`` grade as a whole number of hundredths (bigint)."""
    return (_col(c) * 100).cast("long")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def exact_mean(sum_hundredths: Column | str, n: Column | str,
               scale: int = 2, precision: int = 4) -> Column:
    """``sum / n`` rounded half away from zero to two decimals, NULL when n is 0.

    ``sum_hundredths`` is the sum of the values in hundredths, so the quotient
    is formed in integers: ``(2|s| + n) div 2n`` hundredths.
    """
    s, n = _col(sum_hundredths).cast("long"), _col(n).cast("long")
    q = F.signum(s).cast("long") * _div(F.abs(s) * 2 + n, n * 2)
    value = (q.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},{scale})")
    return F.when(n > 0, value)


def exact_rate(hits: Column | str, n: Column | str) -> Column:
    """``100 * hits / n`` rounded half up to one decimal as ``decimal(4,1)``; NULL when n is 0."""
    h, n = _col(hits).cast("long"), _col(n).cast("long")
    tenths = _div(h * 2000 + n, n * 2)
    return F.when(n > 0, (tenths.cast("decimal(38,0)") / F.lit(10)).cast("decimal(4,1)"))


def count_if(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` holds."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def both_first_partials_failed(mark: str = PASS_MARK) -> Column:
    """True when partials 1 and 2 of the same enrolment are both below the pass mark."""
    m = F.lit(mark).cast("decimal(4,2)")
    return (F.col(PARTIALS[0]) < m) & (F.col(PARTIALS[1]) < m)
