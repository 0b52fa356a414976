"""Calendar parts of sale dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.columns import col, flag


def parse_sale_date(c: str | Column) -> Column:
    """The DATE named by the first 10 characters ('YYYY-MM-DD', maybe followed
    by a time).  NULL stays NULL; text that names no valid date fails the job
    (whatever the session's ANSI setting)."""
    text = col(c).cast("string")
    parsed = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable sale date: "), text)),
    ).otherwise(parsed)


def day_of_week(date: str | Column) -> Column:
    """Monday 0 to Sunday 6 (Spark's ``dayofweek`` starts at Sunday = 1)."""
    return F.weekday(col(date))


def weekend(dow: str | Column) -> Column:
    """1 on Saturday and Sunday (day_of_week >= 5), else 0, also when unknown."""
    return flag(col(dow) >= 5)
