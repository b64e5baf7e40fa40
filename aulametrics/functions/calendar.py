"""Calendar attributes of dates and the student age bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Age band labels, youngest first, then the label for an unknown age.
AGE_BANDS = ["Menor de 16", "16-18", "19-21", "Mayor de 21"]
UNKNOWN_AGE = "Desconocido"


def age_band(age: Column | str = "age") -> Column:
    """Band of an age: below 16, 16-18, 19-21, above 21 (bounds inclusive); NULL is unknown."""
    a = F.col(age) if isinstance(age, str) else age
    a = a.try_cast("int")
    return (F.when(a.isNull(), F.lit(UNKNOWN_AGE))
            .when(a < 16, F.lit(AGE_BANDS[0]))
            .when(a <= 18, F.lit(AGE_BANDS[1]))
            .when(a <= 21, F.lit(AGE_BANDS[2]))
            .otherwise(F.lit(AGE_BANDS[3])))


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add day, month, full English month name, quarter, semester and year of a date column.

    The semester is 1 for January to June and 2 otherwise.
    """
    d = F.col(date_col)
    return df.withColumns({
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "semester": F.when(F.month(d) <= 6, 1).otherwise(2),
        "year": F.year(d),
    })


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal read in the session time zone (UTC), whatever the local zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
