"""Small edge-case tables with nulls, duplicates, dangling foreign keys and special characters.

All names, addresses and invalid values are synthetic. They are sampled from short lists so that
keys collide often and each key is skewed toward one value.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trayline.sources.schemas import TABLES

Rows = list[dict]

CAMPUSES = [
    *["Oak"] * 9,
    *["Oak Hill"] * 3,
    "OAK",
    "Oka",
    " Oak ",
    "Mill & Forge",
    "Mill and Forge",
    'Côte <"East/West">, 100%+*',
    "Two\nLines\tand\\ a\r\nTab",
    "Elm 🌳",
    "Long" + " and winding" * 30,
    "",
    None,
]
SITES = [*["Academy"] * 6, *["College Preparatory"] * 4, "Unknown", "", None]
SCHOOL_NAME_SUFFIXES = [
    *["Academy"] * 5,
    *["College Preparatory"] * 3,
    *["Middle School"] * 2,
    "College Prep",
]
REGIONS = [*["NVAL"] * 4, "Nval", "LAKE", "GULF", "", None]
MEALS = [*["Lunch"] * 5, *["Breakfast"] * 3, "LUNCH", 'Snack, "late" <b>', "", None]
TITLES = [
    *["Cafeteria Manager", "Regional Manager"] * 3,
    "Sr. Cafeteria Manager",
    "cafeteria manager",
    "Cafeteria Assistant Manager",
    "Regional Manager and Cafeteria Manager",
    "Special Diet Manager",
    *["Cook", "COOK"] * 2,
    "Cook" + "!" * 100,
    "",
    None,
]
NAMES = [
    "Ada Quill",
    "ADA QUILL",
    'Bo "B" O\'Reed, Jr.',
    "Zoë <Z> & Co",
    "n" * 101,
    "",
    None,
]
BAD_DATES = [
    "2024-02-30",
    "15/4/2024",
    "2024-4-5",
    "2024-04-15 24:00:00",
    "2024-04-15T10:00:00",
    "4/15/2024 7:5",
    "4/15/24",
    "2024-04-15\n",
    "0000-00-00",
    "pending",
    "",
    None,
]
DAYS = [
    date(2024, 3, 25) + timedelta(n)
    for n in (0, 1, 2, 5, 7, 8, 14, 23, 24, 25, 30, 37, 43)
]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate all twelve tables deterministically from the seed."""
    rng = Random(seed)
    choice = rng.choice

    def generate_rows(
        row_count: int, key_col: str | None, **columns: Sequence | Callable
    ) -> Rows:
        # Keys are unique, non-contiguous and unordered, and may be negative.
        keys = rng.sample(
            range(-row_count // 20, row_count + row_count // 20), row_count
        )
        return [
            ({key_col: key} if key_col else {})
            | {
                name: spec() if callable(spec) else choice(spec)
                for name, spec in columns.items()
            }
            for key in keys
        ]

    def random_date_string() -> str | None:
        day = choice(DAYS)
        variants = [f"{day}", f" {day} ", f"{day} 23:59:59", f"{day:%m/%d/%Y}"]
        return choice(
            [*variants * 2, f"{day.month}/{day.day}/{day.year} 0:00", choice(BAD_DATES)]
        )

    def random_timestamp() -> datetime:
        start = datetime.combine(choice(DAYS), datetime.min.time())
        return start + timedelta(
            minutes=15 * rng.randrange(8), microseconds=choice([0, 0, 1])
        )

    def random_school_name() -> str | None:
        campus = choice(CAMPUSES)
        return (
            f"{campus} {choice(SCHOOL_NAME_SUFFIXES)}"
            if campus
            else choice([campus, "  "])
        )

    def random_email(user_count: int) -> str | None:
        address = f"user{rng.randrange(user_count)}@example.org"
        edge_case = choice([address + " ", "", None, "a" * 101])
        return choice(
            [*[address] * 4, address.upper(), *["desk@example.org"] * 3, edge_case]
        )

    def make_id_pool(start: int, count: int) -> list[int | None]:
        return [*range(start, start + count)] * max(1, 60 // count) + [None, 1, 9999]

    counts = [None, -3, 0, 1, 20, 40, 48, 49, 50, 50, 50, 51, 52, 60, 500]
    absences = [
        None,
        float("nan"),
        float("inf"),
        -1.0,
        0.0,
        0.5,
        1.25,
        1.5,
        2.5,
        10.0,
        70.0,
    ]
    days = [*DAYS, *DAYS[7:10] * 2, None]
    return {
        "attendance_feeds": generate_rows(
            600,
            "seq",
            feed=[1, 2, 3, 3, 4, 5, 5, 5],
            school_name=random_school_name,
            att_date=random_date_string,
            membership=counts,
            absences=absences,
            attendance=counts,
            received_at=random_timestamp,
        ),
        "meal_claims": generate_rows(
            900,
            "seq",
            campus=CAMPUSES,
            site=SITES,
            region=REGIONS,
            sale_date=random_date_string,
            meal_type=MEALS,
            total_meal_count=counts,
            received_at=random_timestamp,
        ),
        "contacts": generate_rows(
            24,
            "seq",
            name=NAMES,
            email=lambda: random_email(60),
            campus=[*CAMPUSES[7:], "hill", "ô"],
            region=REGIONS,
            job_title=TITLES[:10] + TITLES[-3:],
        ),
        "schools": generate_rows(
            16, "school_id", campus=CAMPUSES, region_id=make_id_pool(101, 5)
        ),
        "code_lists": code_lists(),
        "bulk_sales": generate_rows(
            500,
            "bulk_sale_id",
            school_id=make_id_pool(0, 16),
            meal_type_id=make_id_pool(201, 4),
            menu_item_id=make_id_pool(1001, 9),
            transaction_date=days,
            posted_at=random_timestamp,
        ),
        "bulk_summary_sales": generate_rows(
            900,
            None,
            bulk_sale_id=make_id_pool(0, 500),
            price_type_id=make_id_pool(301, 5),
            meal_count=[-1, *counts],
        ),
        "person_sales": generate_rows(
            400,
            "person_sale_id",
            buyer_school_id=make_id_pool(0, 8),
            buyer_grade_id=make_id_pool(401, 8),
            sale_date=days,
            posted_at=random_timestamp,
        ),
        "person_sales_detail": generate_rows(
            2400,
            None,
            person_sale_id=make_id_pool(0, 400) + [7, 8] * 100,
            meal_type_id=make_id_pool(201, 4),
            menu_item_id=make_id_pool(1001, 9),
            price_type_id=make_id_pool(301, 5),
            is_meal=[0, 1, 2, 3, None],
            sale_count=[None, -2, -1, 0, 1, 1, 1, 30],
        ),
        "app_users": generate_rows(
            60,
            "user_id",
            display_name=NAMES,
            email=lambda: random_email(60),
            job_title=TITLES,
            modified_on=["09:30:00.000000", None],
        ),
        "role_assignments": generate_rows(
            140,
            "role_assignment_id",
            role_id=make_id_pool(501, 8),
            user_id=make_id_pool(0, 90),
        ),
        "access_requests": generate_rows(
            500,
            "seq",
            request_type=[*["sync"] * 8, "exception", "exception", "SYNC"],
            display_name=NAMES,
            email=lambda: random_email(70),
            job_title=TITLES,
            role_id=make_id_pool(501, 8),
            expiration_date=[None, date(2024, 6, 15), date(2024, 6, 16)],
            requested_at=random_timestamp,
        ),
    }


def code_lists() -> Rows:
    """Return codes with duplicate, null and mixed-case labels, and a region with no valid state."""
    labels_by_kind = {
        (1, "state"): ["Averon", None],
        (101, "region"): ["NVAL", "Nval", "LAKE", None, "LOST"],
        (201, "meal_type"): ["Lunch", "Lunch", "Breakfast", None],
        (301, "price_type"): ["STUDENT", "Student", "STUDENT", "ADULT", None],
        (401, "grade"): ["K", "k", "5", "6", "12", "01", "PK", None],
        (501, "role"): [
            "Cafeteria Manager",
            "Support Cafeteria Manager",
            "Agent",
            "No Access",
            "Administrator",
            "AGENT",
            "no access",
            None,
        ],
        (1001, "menu_item"): [
            "AC Soup",
            "AC Soup",
            "cp wrap",
            "Acorn",
            " AC",
            "",
            None,
            "X",
            "Y",
        ],
    }
    state_by_region = {101: 1, 102: 1, 103: 2, 104: 1, 105: 101}
    reimbursable_flags = dict.fromkeys(range(1001, 1008), 1) | {1008: 2}
    return [
        {
            "code_id": code_id,
            "kind": kind,
            "label": label,
            "state_id": state_by_region.get(code_id),
            "is_reimbursable": reimbursable_flags.get(code_id),
        }
        for (start_id, kind), labels in labels_by_kind.items()
        for code_id, label in enumerate(labels, start_id)
    ]


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to a single Parquet file with the table's schema. Omitted fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> Rows:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
