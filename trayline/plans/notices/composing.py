"""From issues to notices, messages and digests.

A *heading* is everything about a school's notice except its body. Every school with an issue has
one; it becomes a notice if somebody can be addressed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import holds
from trayline.functions.dates import week_monday
from trayline.functions.text import render_template
from trayline.operators.joins import lookup_join
from trayline.operators.ordered import concat_by_key, with_group_row_number
from trayline.plans.notices import wording
from trayline.plans.notices.routing import ADDRESS_COLUMNS, with_recipients

NOTICE_COLUMNS = (
    "school_name",
    "region",
    "week_start",
    "week_end",
    "deadline",
    *ADDRESS_COLUMNS,
    "subject",
    "document_name",
    "issue_count",
)


def summarise_issues(
    issues: DataFrame, keys: Sequence[str] = ("school_name",)
) -> DataFrame:
    """One row per school, with its totals, review week, subject and document name.

    The first issue in the sales file, which need not be the earliest, gives the region and starts
    the week. Issues outside that week still count.
    """
    schools = issues.groupBy(*keys).agg(
        F.min_by("region", "seq").alias("region"),
        F.min_by("sale_date", "seq").alias("week_start"),
        F.count("*").alias("issue_count"),
        F.sum("meals_over").alias("meals_over"),
    )
    return schools.withColumn("week_end", wording.week_end()).withColumns(
        {
            "subject": render_template(wording.SUBJECT_TEMPLATE),
            "document_name": render_template(wording.DOCUMENT_NAME_TEMPLATE),
        }
    )


def build_notice_headings(
    issues: DataFrame, contacts: DataFrame, run_date: date
) -> DataFrame:
    """The routed heading of every school with an issue."""
    routed = with_recipients(summarise_issues(issues), contacts)
    return routed.withColumn("deadline", wording.deadline(run_date))


def has_addressee() -> Column:
    """Whether a heading becomes a notice."""
    return F.col("to_name").isNotNull()


def render_issue_tables(issues: DataFrame) -> DataFrame:
    """Each school's issues as the HTML ``issue_rows`` of a table, in sales file order."""
    rendered = issues.withColumn("issue_rows", wording.render_issue_row())
    return concat_by_key(rendered, ["school_name"], "seq", "issue_rows", "\n")


def with_body(notices: DataFrame, issues: DataFrame) -> DataFrame:
    """The notices with their whole HTML ``body`` as one value, as a mailer needs it."""
    body = F.concat_ws(
        "\n", wording.opening(), "issue_rows", wording.render_footer(), F.lit("")
    )
    # Repetitive markup compresses so well that it could be mistaken for small enough to broadcast.
    joined = notices.join(render_issue_tables(issues).hint("merge"), "school_name")
    return joined.select(*NOTICE_COLUMNS, body.alias("body"))


def render_document_lines(notices: DataFrame, issues: DataFrame, key: str) -> DataFrame:
    """The same bodies piece by piece: each ``line`` with ``position`` and its notice's ``key``."""

    def line(section: int, seq: Column, text: Column) -> Column:
        position = F.struct(
            F.lit(section).alias("section"), seq.cast("bigint").alias("seq")
        )
        return F.struct(position.alias("position"), text.alias("line"))

    frame = F.array(
        line(1, F.lit(0), wording.opening()), line(3, F.lit(0), wording.render_footer())
    )
    row = F.array(line(2, F.col("seq"), wording.render_issue_row()))
    listed = lookup_join(issues, notices.select("school_name", key), ["school_name"])
    return notices.select(key, F.inline(frame)).unionByName(
        listed.select(key, F.inline(row))
    )


def render_numbered_issue_rows(issues: DataFrame) -> DataFrame:
    """Each issue's HTML table row as ``text``, with its ``position`` in its school, from 1."""
    numbered = with_group_row_number(issues, ["school_name"], "seq", "position")
    return numbered.select(
        "school_name", "position", wording.render_issue_row().alias("text")
    )


def render_body_fragments(notices: DataFrame, issues: DataFrame) -> DataFrame:
    """Each notice's body as pieces of bounded size: the opening at 0, the issues, the closing."""
    rows = render_numbered_issue_rows(issues).join(notices, "school_name", "left_semi")
    openings = notices.select("school_name", F.lit(0), wording.opening())
    closings = notices.select(
        "school_name", F.col("issue_count") + 1, wording.render_footer()
    )
    return rows.union(openings).union(closings)


def notices_to_messages(notices: DataFrame) -> DataFrame:
    """Notices with a body as mail messages. ``recipients`` lists addressee and copy."""
    recipients = F.concat_ws(",", "to_email", "cc_email").alias("recipients")
    return notices.select(
        "school_name", "to_email", "cc_email", recipients, "subject", "body"
    )


def build_weekly_headings(issues: DataFrame, contacts: DataFrame) -> DataFrame:
    """One routed heading per school and Monday-to-Sunday week, with a short list of its issues.

    ``issues`` is read several times.
    """
    keys = ["school_name", "week_monday"]
    issues = issues.withColumn("week_monday", week_monday("sale_date"))
    entries = issues.withColumn(
        "issue_list", render_template(wording.ISSUE_ENTRY_TEMPLATE)
    )
    lists = concat_by_key(entries, keys, "seq", "issue_list", "; ")
    headings = with_recipients(summarise_issues(issues, keys), contacts)
    return headings.join(lists.hint("merge"), keys).select(
        "school_name",
        "week_monday",
        "region",
        "week_start",
        "subject",
        "to_email",
        "cc_email",
        "issue_count",
        "meals_over",
        "issue_list",
    )


def build_manager_digest(notices: DataFrame) -> DataFrame:
    """Per lower-cased address, the notices that reach it and the school that is furthest over.

    A notice counts once for somebody who is both addressed and copied.
    """
    to_email = F.lower("to_email")
    cc_email = F.lower("cc_email")
    addresses = F.array_distinct(F.array_compact(F.array(to_email, cc_email)))
    addressed = holds(F.col("email") == to_email)
    worst_first = F.struct((-F.col("meals_over")).alias("meals_under"), "school_name")
    return (
        notices.withColumn("email", F.explode(addresses))
        .groupBy("email")
        .agg(
            F.count_if(addressed).alias("addressed_count"),
            F.count_if(~addressed).alias("copied_count"),
            F.sum("issue_count").alias("issue_count"),
            F.sum("meals_over").alias("meals_over"),
            F.min(worst_first)["school_name"].alias("worst_school"),
        )
    )
