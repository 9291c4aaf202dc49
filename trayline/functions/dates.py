"""Date parsing, reporting periods and incremental load windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName, as_column

_YEAR_PATTERN = r"(?!0000)\d{4}"
_YEAR_FIRST_PATTERN = (
    rf"^ *{_YEAR_PATTERN}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *\z"
)
_MONTH_FIRST_PATTERN = (
    rf"^ *(\d\d?)/(\d\d?)/({_YEAR_PATTERN})(?: (?:[01]?\d|2[0-3]):[0-5]\d)? *\z"
)


def parse_date(text: ColumnOrName, further_formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as a date, returning null if it is malformed or not a valid date.

    Ignoring surrounding spaces, the accepted formats are ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``,
    ``M/d/yyyy`` and ``M/d/yyyy H:mm``. Matching the format by regex first avoids the cost of an
    exception per failed format, and makes the result independent of the session's parser policy.
    ``further_formats`` are Spark datetime patterns tried as fallbacks for unparsed values.
    """
    text = as_column(text)
    year_first = F.when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2"),
    )
    fallback_dates = (
        F.try_to_date(F.trim(text), pattern) for pattern in further_formats
    )
    return F.coalesce(year_first.try_cast("date"), *fallback_dates)


def format_iso_date(date_col: ColumnOrName) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return as_column(date_col).cast("string")


def week_monday(date_col: ColumnOrName) -> Column:
    """Truncate a date to the start of its Monday-to-Sunday week."""
    return F.trunc(date_col, "week")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is unaffected by the session or system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class LoadWindow:
    """The half-open interval ``[start, end)`` of arrival times covered by one load.

    A bound of ``None`` leaves that side unbounded.
    """

    start: datetime | None = None
    end: datetime | None = None

    @property
    def label(self) -> str:
        """The window as an ISO 8601 interval, used to record a completed load."""
        return "/".join(
            bound.isoformat() if bound else ".." for bound in (self.start, self.end)
        )

    @classmethod
    def from_label(cls, label: str) -> "LoadWindow":
        """Parse a window from its ``label``."""
        bounds = label.split("/")
        return cls(
            *(
                None if bound == ".." else datetime.fromisoformat(bound)
                for bound in bounds
            )
        )

    def overlaps(self, other: "LoadWindow") -> bool:
        """Return whether this window overlaps ``other``."""
        start = max(self.start or datetime.min, other.start or datetime.min)
        end = min(self.end or datetime.max, other.end or datetime.max)
        return start < end

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Return whether ``timestamp`` falls within the window."""
        in_window = F.lit(True)
        if self.start:
            in_window &= as_column(timestamp) >= timestamp_ntz_literal(self.start)
        if self.end:
            in_window &= as_column(timestamp) < timestamp_ntz_literal(self.end)
        return in_window


def load_windows(cutoffs: Sequence[datetime]) -> list[LoadWindow]:
    """Split the full timeline at ``cutoffs`` into contiguous windows, earliest first."""
    return [
        LoadWindow(start, end)
        for start, end in pairwise([None, *sorted(cutoffs), None])
    ]
