"""Edge-case tests for the column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import BAD_DATES
from trayline.functions.counts import whole_absences
from trayline.functions.dates import LoadWindow, load_windows, parse_date
from trayline.functions.roles import role_from_title
from trayline.functions.schools import (
    campus_of,
    school_key,
    site_from_grade,
    site_from_menu_item,
)
from trayline.functions.text import escape_html, render_template
from trayline.sources.tables import create_literal_df

APRIL_5 = date(2024, 4, 5)

CASES = {
    parse_date: {
        "2024-04-05": APRIL_5,
        "  2024-04-05 23:59:59 ": APRIL_5,
        "4/5/2024": APRIL_5,
        "04/05/2024 7:05": APRIL_5,
        "2/29/2024": date(2024, 2, 29),
        "2024-03-10 02:30:00": date(2024, 3, 10),
        "2/29/2023": None,
        "0000-01-01": None,
        "\t2024-04-05": None,
        "2024-04-05 10:00": None,
        "4/5/2024 24:00": None,
        **dict.fromkeys(BAD_DATES),
    },
    whole_absences: {
        "0.5": 0,
        "1.5": 2,
        "2.5": 2,
        "-2.5": -2,
        "2.51": 3,
        "NaN": None,
        "-Infinity": None,
        "1e300": None,
    },
    site_from_menu_item: {
        "AC Soup": "Academy",
        "acorn squash": "Academy",
        "cp Wrap": "College Preparatory",
        " AC Soup": "Unknown",
        None: "Unknown",
    },
    site_from_grade: {
        "k": "Academy",
        "5": "Academy",
        "6": "College Preparatory",
        "12": "College Preparatory",
        "01": "Unknown",
        "PK": "Unknown",
        None: "Unknown",
    },
    role_from_title: {
        "Sr. CAFETERIA manager": "Cafeteria Manager",
        "Cafeteria Assistant Manager": "Cafeteria Manager",
        "Regional Manager / Cafeteria Manager": "Cafeteria Manager",
        "Special Diet Manager, Regional Manager": "Support Cafeteria Manager",
        "Special Diet Manager": "Agent",
        "Cafeteria  Manager": "No Access",
        None: "No Access",
    },
    school_key: {
        "  Mill  & Forge College PREP ": "mill and forge college preparatory",
        "College Prep Côte": "college prep côte",
        None: None,
    },
    campus_of: {
        "Oak Academy": "Oak",
        "Academy Hill College Preparatory": "Academy Hill",
        "Oak": "Oak",
    },
    escape_html: {
        '<a href="x">&lt;\'': "&lt;a href=&quot;x&quot;&gt;&amp;lt;&#x27;",
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    input_df = create_literal_df(
        spark, [(value,) for value in CASES[function]], "value string"
    )
    assert (
        dict(input_df.select("value", function("value")).collect()) == CASES[function]
    )


def test_default_date_formats_take_precedence_over_extra_formats(spark):
    input_df = create_literal_df(
        spark, [("05.04.2024",), ("4/5/2024",)], "value string"
    )
    parsed_df = input_df.select(parse_date("value", ["d/M/yyyy", "dd.MM.yyyy"]))
    assert parsed_df.collect() == [(APRIL_5,), (APRIL_5,)]


def test_template_renders_dates_as_iso_and_nulls_as_empty_strings(spark):
    input_df = create_literal_df(spark, [(APRIL_5, None)], "day date, meal string")
    rendered_col = render_template("{day} {meal} +{count}", count=F.lit(3))
    assert input_df.select(rendered_col).first()[0] == "2024-04-05  +3"


def test_load_windows_do_not_overlap():
    windows = load_windows([datetime(2024, 5, 1), datetime(2024, 4, 1)])
    assert [LoadWindow.from_label(window.label) for window in windows] == windows
    assert all(
        left.overlaps(right) == (left == right) for left in windows for right in windows
    )
    assert all(window.overlaps(LoadWindow()) for window in windows)
