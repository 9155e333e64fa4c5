"""Default date parameters for the named queries.

Jobs never read the system clock, so runs are reproducible.
"""

from datetime import date, datetime

RUN_DATE = date(2022, 5, 20)
LAST_RUN = datetime(2022, 5, 19)
FIRST_WORKBOOK_PERIOD = date(2021, 12, 1)

# Closed months to be restated, as (rate month, period).
RESTATEMENT = (
    (date(2021, 12, 1), date(2021, 12, 1)),
    (date(2022, 1, 1), date(2022, 1, 1)),
    (date(2021, 11, 1), date(2022, 2, 1)),
)
