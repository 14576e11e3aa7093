"""Default parameters of the named reports and jobs."""

import datetime as dt

# The backfill range the named jobs cover.
RANGE_START = dt.date(2019, 1, 1)
RANGE_END = dt.date(2024, 12, 31)
# Rate limit used for call budgets, requests per minute.
RATE_PER_MINUTE = 200
