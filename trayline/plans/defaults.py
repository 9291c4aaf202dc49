"""Default query parameters, set for the spring 2024 term review.

Rules and jobs have no such defaults and never read the system clock, so runs are reproducible.
"""

from datetime import date, datetime

RUN_TIME = datetime(2024, 6, 16, 8)
RUN_DATE = RUN_TIME.date()

FEED_NUMBERS = (1, 2, 3, 4, 5)

MERGED_REGION = "BASN"
MERGED_FEEDS = (3, 5)

REPORT_START = date(2024, 4, 17)
REPORT_END = date(2024, 4, 19)
REPORT_REGION = "NVAL"
