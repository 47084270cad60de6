"""Key columns for each grain of the panel data.

A *series* is one brand in one country, and it has at most one distinct row per *day*.
A *series-month* is one calendar month of a series; its phases sum to 1.
A *season* is one month of the year of a series across all years, e.g. every January.

After deduplication, the calendar bounds the size of each group (31 rows for a series-month,
31 per year for a season), so each is safe to process in one task regardless of panel size.
Groups that span series, such as a country or a weekday, have no such bound.
"""

SERIES_KEYS = ("country", "brand")
DAY_KEYS = (*SERIES_KEYS, "date")
SERIES_MONTH_KEYS = (*SERIES_KEYS, "year", "month")
SEASON_KEYS = (*SERIES_KEYS, "month")
