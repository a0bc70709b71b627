"""Working-day adjustment of prescribing rates.

A month has 18 to 23 working days, and the count for a given month varies by year. This alone shifts
item counts by several per cent, which a year-over-year comparison would mistake for a real change.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxtrends.functions.months import shift_month
from rxtrends.operators.totals import get_distinct_months
from rxtrends.session import checkpointed, create_local_dataframe

STANDARD_MONTH_DAYS = 21

# England's bank holidays per calendar month, excluding the two at Easter.
FIXED_HOLIDAYS = {1: 1, 5: 2, 8: 1, 12: 2}

# One-off changes since 2014: the Platinum Jubilee, which also moved a holiday from May to June,
# the state funeral and the coronation.
EXTRA_HOLIDAYS = {(2022, 5): -1, (2022, 6): 2, (2022, 9): 1, (2023, 5): 1}


def working_days(month: date) -> int:
    """Count the weekdays in a month, excluding bank holidays in England."""
    easter = pd.Timestamp(month.year, 1, 1) + pd.offsets.Easter()
    good_friday = easter - timedelta(days=2)
    easter_monday = easter + timedelta(days=1)
    holiday_count = (
        FIXED_HOLIDAYS.get(month.month, 0)
        + EXTRA_HOLIDAYS.get((month.year, month.month), 0)
        + [good_friday.month, easter_monday.month].count(month.month)
    )
    return int(np.busday_count(month, shift_month(month, 1))) - holiday_count


def with_working_day_rate(
    series_df: DataFrame, standard_days: int = STANDARD_MONTH_DAYS
) -> DataFrame:
    """Add ``working_days`` and the rate normalised to a month of ``standard_days`` working days."""
    series_df = checkpointed(series_df)
    day_counts = [
        (month, working_days(month)) for month in get_distinct_months(series_df, "date")
    ]
    calendar_df = create_local_dataframe(
        series_df.sparkSession, day_counts, "date date, working_days int"
    )
    adjusted_rate = col("items_per_1000") * standard_days / col("working_days")
    return series_df.join(calendar_df, "date").select(
        *series_df.columns, "working_days", adjusted_rate.alias("adjusted_per_1000")
    )
