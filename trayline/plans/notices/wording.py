"""Notice templates. Each ``{field}`` placeholder is filled from the column of the same name."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.functions.text import escape_html, render_template

DAYS_TO_RESOLVE = 7

# Mail rules and archives depend on these subject line and document name formats.
SUBJECT_TEMPLATE = "Weekly Claim Review {school_name} ({week_start} to {week_end})"
DOCUMENT_NAME_TEMPLATE = "email_preview_{school_name}_{week_start}.html"

ISSUE_ENTRY_TEMPLATE = "{sale_date} {meal_type} +{meals_over}"

HEADER_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>{subject}</title></head>
<body>
<p>Hello {to_name},</p>
<p>On the days below, your school claimed more meals than it had students present.
Please correct or explain each claim by <strong>{deadline} at 8:00 A.M.</strong></p>
<table>
<tr><th>School</th><th>Meal</th><th>Date</th>
<th>Claimed</th><th>Attendance</th><th>Over by</th></tr>"""

ISSUE_ROW_TEMPLATE = (
    "<tr><td>{school_name}</td><td>{meal_type}</td><td>{sale_date}</td>"
    "<td>{total_meal_count}</td><td>{attendance}</td><td>{meals_over}</td></tr>"
)

FOOTER_TEMPLATE = """</table>
<h2>Next steps</h2>
<ol>
<li>Check each site's counts for these days against the till's sales by menu item.</li>
<li>Check attendance in the student records. If it is higher there, reply with the evidence.</li>
<li>Enter any corrected meal counts before {deadline}.</li>
<li>Bring the food production records into line with what you corrected.</li>
</ol>
{copy_line}</body>
</html>"""

CC_LINE_TEMPLATE = "<p>cc: {cc_name}</p>\n"


def week_end() -> Column:
    """Return the last date of the seven-day period beginning on ``week_start``."""
    return F.date_add("week_start", 6)


def deadline(run_date: date) -> Column:
    """Return the resolution deadline for issues found on ``run_date``."""
    return F.lit(run_date + timedelta(days=DAYS_TO_RESOLVE))


def opening() -> Column:
    """Render the notice HTML up to and including the table header."""
    return _render_html(HEADER_TEMPLATE, "subject", "to_name")


def render_issue_row() -> Column:
    """Render an issue as an HTML table row."""
    return _render_html(ISSUE_ROW_TEMPLATE, "school_name", "meal_type")


def render_footer() -> Column:
    """Render the notice HTML after the last issue, including the CC recipient if there is one."""
    cc_line = F.when(
        F.col("cc_name").isNotNull(), _render_html(CC_LINE_TEMPLATE, "cc_name")
    )
    return render_template(FOOTER_TEMPLATE, copy_line=cc_line)


def _render_html(template: str, *text_fields: str) -> Column:
    return render_template(
        template, **{field: escape_html(field) for field in text_fields}
    )
