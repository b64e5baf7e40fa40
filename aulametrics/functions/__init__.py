"""Column expressions shared by the operators; all are built-in Spark functions."""

from aulametrics.functions.calendar import age_band, with_calendar
from aulametrics.functions.grades import (exact_mean, exact_rate, fill_grades, final_grade,
                                          hundredths, passed)
from aulametrics.functions.text import fold, fold_like

__all__ = ["age_band", "with_calendar", "exact_mean", "exact_rate", "fill_grades",
           "final_grade", "hundredths", "passed", "fold", "fold_like"]
