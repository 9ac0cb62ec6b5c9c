"""Reporting defaults shared across jobs."""

import datetime as dt

REPORTING_START = dt.date(2024, 10, 1)
# End of the reporting period. The CLI passes the current time instead.
AS_OF = dt.datetime(2025, 4, 1)
DEFAULT_TIME_ZONE = "America/Los_Angeles"
