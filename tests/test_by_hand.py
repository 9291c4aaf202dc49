"""Tests that check reports on small synthetic datasets against hand-computed results."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tests.odd_rows import code_lists, write_tables
from trayline import catalog
from trayline.sources.schemas import TABLES

REPORTS = catalog.reports()

NVAL, LAKE, LOST = 101, 103, 105
LUNCH = 201
ALSO_LUNCH = 202
STUDENT = 301
ADULT = 304
GRADE_K = 401
SOUP = 1001
WRAP = 1003
ACORN = 1004
NOT_REIMBURSABLE = 1008
NOWHERE = 9999
MON, TUE, WED, THU, FRI = (date(2024, 4, day) for day in range(15, 20))
APRIL, MAY = date(2024, 4, 1), date(2024, 5, 1)


def feed_lines(*lines):
    """Build attendance rows from (school, day, present[, feed]) tuples, defaulting to feed 1."""
    return [
        (seq, school, str(day), present, 0.0, None, *(feed or [1]))
        for seq, (school, day, present, *feed) in enumerate(lines)
    ]


def make_lunch_claims(*claims):
    """Build Academy lunch claim rows from (campus, day, meals) tuples."""
    return [
        (seq, campus, "Academy", "NVAL", str(day), "Lunch", meals)
        for seq, (campus, day, meals) in enumerate(claims)
    ]


SALES = {
    "schools": [(1, "Oak", NVAL), (2, "Elm", LAKE), (3, "Fir", LOST)],
    "bulk_sales": [
        (1, 1, LUNCH, SOUP, WED),
        (2, 1, LUNCH, SOUP, THU),
        (3, 2, LUNCH, WRAP, MAY),
        (4, 3, LUNCH, SOUP, WED),
        (5, 1, LUNCH, SOUP, None),
        (6, 1, LUNCH, NOT_REIMBURSABLE, WED),
    ],
    "bulk_summary_sales": [
        *[
            (1, STUDENT, 30),
            (1, STUDENT, 30),
            (1, ADULT, 4),
            (2, STUDENT, 20),
            (3, STUDENT, 9),
        ],
        *[(4, STUDENT, 5), (5, STUDENT, 6), (6, ADULT, 7), (NOWHERE, STUDENT, None)],
    ],
    "person_sales": [(1, 1, GRADE_K, WED), (2, 1, NOWHERE, WED)],
    "person_sales_detail": [
        (1, LUNCH, SOUP, STUDENT, 1, 1),
        (1, ALSO_LUNCH, SOUP, STUDENT, 2, 2),
        (1, LUNCH, SOUP, STUDENT, 3, 5),
        (1, LUNCH, SOUP, STUDENT, 3, -2),
        (1, LUNCH, SOUP, STUDENT, 0, 4),
        (1, LUNCH, SOUP, STUDENT, 1, -1),
        (1, NOWHERE, SOUP, STUDENT, 1, 8),
        (1, LUNCH, NOWHERE, ADULT, 1, 3),
        (2, LUNCH, SOUP, STUDENT, 1, 2),
    ],
    "attendance_feeds": feed_lines(
        ("Oak Academy", WED, 65), ("Elm College Preparatory", MAY, -3)
    ),
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs and checks a report. Input rows are tuples in schema order."""

    def assert_report_matches(report, tables, expected):
        rows_by_table = {
            table: [dict(zip(TABLES[table].names, row)) for row in rows]
            for table, rows in tables.items()
        }
        data_dir = write_tables(tmp_path, rows_by_table | {"code_lists": code_lists()})
        assert_same_rows(REPORTS[report](spark, data_dir).collect(), expected)

    return assert_report_matches


def test_bulk_lines_are_not_aggregated_and_person_total_includes_uncategorized_meals(
    check,
):
    oak = ("Oak", "Academy", "NVAL", "Averon")
    lunch = ("Lunch", "AC Soup")
    expected = [
        (1, *oak, WED, *lunch, 30, 0, 0, 30, "Bulk"),
        (1, *oak, WED, *lunch, 30, 0, 0, 30, "Bulk"),
        (2, *oak, THU, *lunch, 20, 0, 0, 20, "Bulk"),
        (1, *oak, WED, *lunch, 1, 2, 3, 10, "Person"),
    ]
    check("sales_extract", SALES, expected)


def test_excluded_lines_report_first_matching_reason(check):
    expected = [
        ("Bulk", "counted", 4, 89),
        ("Bulk", "not_student", 1, 4),
        ("Bulk", "no_location", 1, 5),
        ("Bulk", "no_date", 1, 6),
        ("Bulk", "not_reimbursable", 1, 7),
        ("Bulk", "no_header", 1, 0),
        ("Person", "counted", 5, 10),
        ("Person", "void", 1, -1),
        ("Person", "no_meal_type", 1, 8),
        ("Person", "no_menu_item", 1, 3),
        ("Person", "no_grade", 1, 2),
    ]
    check("extract_exclusions", SALES, expected)


def test_monthly_claim_is_capped_at_daily_attendance(check):
    # Oak served 70 meals to 65 students on Wednesday, and 20 on Thursday (no attendance record).
    expected = [
        ("Oak Academy", APRIL, "Lunch", 2, 1, 81, 2, 3, 90, 5, 85),
        ("Elm College Preparatory", MAY, "Lunch", 1, 0, 9, 0, 0, 9, 9, 0),
    ]
    check("monthly_reimbursement_claim", SALES, expected)


def test_rollup_distinguishes_null_state_from_grand_total(check):
    oak, elm = (3, 81, 2, 3, 90), (1, 9, 0, 0, 9)
    expected = [
        (0, None, None, None, None, 4, 90, 2, 3, 99),
        (1, "Averon", None, None, None, *oak),
        (2, "Averon", "NVAL", None, None, *oak),
        (3, "Averon", "NVAL", "Oak", None, *oak),
        (4, "Averon", "NVAL", "Oak", "Academy", *oak),
        (1, None, None, None, None, *elm),
        (2, None, "LAKE", None, None, *elm),
        (3, None, "LAKE", "Elm", None, *elm),
        (4, None, "LAKE", "Elm", "College Preparatory", *elm),
    ]
    check("meal_count_rollup", SALES, expected)


def test_flagged_days_list_all_sites_once(check):
    days = [("Oak", WED), ("Oak", FRI), ("Elm", MAY)]
    tables = SALES | {
        "attendance_feeds": feed_lines(
            *((f"{campus} Academy", day, 50) for campus, day in days)
        ),
        "meal_claims": make_lunch_claims(*((*day, 60) for day in days * 2)),
    }
    expected = [
        ("Oak", WED, "Academy", "Lunch", "AC Soup", 61, 2, 3, 70, True),
        ("Oak", FRI, None, None, None, 0, 0, 0, 0, True),
        ("Elm", MAY, "College Preparatory", "Lunch", "cp wrap", 9, 0, 0, 9, False),
    ]
    check("issue_menu_item_sales", tables, expected)


def test_appeal_is_independent_of_school_size(check):
    # At both campuses, meal counts are 20% above the mean for soup and 20% below for the other item.
    services = [
        (1, SOUP, WED, 60),
        (1, ACORN, THU, 40),
        (2, SOUP, WED, 600),
        (2, ACORN, THU, 400),
    ]
    tables = {
        "schools": SALES["schools"],
        "bulk_sales": [
            (n, school, LUNCH, item, day)
            for n, (school, item, day, _) in enumerate(services)
        ],
        "bulk_summary_sales": [
            (n, STUDENT, meals) for n, (*_, meals) in enumerate(services)
        ],
    }
    check(
        "menu_item_appeal", tables, [("AC Soup", 2, 660, 1.2), ("Acorn", 2, 440, 0.8)]
    )


def test_attendance_gap_spans_non_school_day(check):
    # Only one of the four schools reports on Wednesday, so it is not a school day.
    days_by_school = {
        "Ash": [MON, TUE, WED, THU, FRI],
        "Elm": [MON, TUE, THU],
        "Fir": [MON, FRI],
        "Rare": [MON],
    }
    lines = feed_lines(
        *((school, day, 1) for school, days in days_by_school.items() for day in days)
    )
    expected = [(1, "Elm", FRI, FRI, 1), (1, "Fir", TUE, THU, 2)]
    check("attendance_gaps", {"attendance_feeds": lines}, expected)


def test_streak_spans_unaudited_day_and_ends_at_compliant_day(check):
    claims = [
        (MON, 53),
        (MON, 51),
        (MON, 10),
        (TUE, 99),
        (WED, 55),
        (THU, 50),
        (FRI, 60),
    ]
    tables = {
        "attendance_feeds": feed_lines(
            *(("Oak Academy", day, 50) for day in (MON, WED, THU, FRI))
        ),
        "meal_claims": make_lunch_claims(*(("Oak", *claim) for claim in claims)),
    }
    check("over_claim_streaks", tables, [("Oak Academy", MON, WED, 2, 3, 9)])


def test_reaudit_classifies_issues_as_resolved_open_or_new(check):
    attendance = [
        (MON, 50),
        (TUE, 50),
        (WED, 50),
        (THU, 50),
        (FRI, 50),
        (TUE, 70, 2),
        (THU, 30, 2),
    ]
    claims = [
        (MON, 60),
        (TUE, 60),
        (WED, 60),
        (THU, 40),
        (FRI, 40),
        (MON, 50),
        (WED, 55),
    ]
    tables = {
        "attendance_feeds": feed_lines(
            *(("Oak Academy", *record) for record in attendance)
        ),
        "meal_claims": make_lunch_claims(*(("Oak", *claim) for claim in claims)),
    }
    expected = [
        ("Oak Academy", MON, "Lunch", 60, 50, 50, 50, "resolved"),
        ("Oak Academy", TUE, "Lunch", 60, 50, 60, 70, "resolved"),
        ("Oak Academy", WED, "Lunch", 60, 50, 55, 50, "open"),
        ("Oak Academy", THU, "Lunch", 40, 50, 40, 30, "new"),
    ]
    check("reaudit_after_corrections", tables, expected)


def test_digest_counts_notice_once_for_recipient_in_both_to_and_cc(check):
    tables = {
        "attendance_feeds": feed_lines(
            ("Oak Academy", MON, 50), ("Elm Academy", MON, 50)
        ),
        "meal_claims": make_lunch_claims(
            ("Oak", MON, 52), ("Oak", MON, 53), ("Elm", MON, 55)
        ),
        "contacts": [
            (1, "Ola", "Ola@example.org", "Oak", "NVAL", "Cafeteria Manager"),
            (2, "Ren", "ren@example.org", "Office", "NVAL", "Regional Manager"),
        ],
    }
    expected = [
        ("ola@example.org", 1, 0, 2, 5, "Oak Academy"),
        ("ren@example.org", 1, 1, 3, 10, "Elm Academy"),
    ]
    check("manager_digest", tables, expected)
