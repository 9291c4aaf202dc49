"""Schema definitions for the programme's tables and files.

``seq`` is a unique sequence number that records file line order or call order. Only ``seq``,
primary keys and arrival timestamps are assumed valid; any other value may be null or an orphaned
foreign key.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_LOCAL_TIME = TimestampNTZType()


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


FEED_FILE = _schema(
    seq=_LONG,
    school_name=_TEXT,
    att_date=_TEXT,
    membership=_LONG,
    absences=_DOUBLE,
    attendance=_LONG,
)
SALES_FILE = _schema(
    seq=_LONG,
    campus=_TEXT,
    site=_TEXT,
    region=_TEXT,
    sale_date=_TEXT,
    meal_type=_TEXT,
    total_meal_count=_LONG,
)
MERGE_LIST_FILE = _schema(feed=_INT, school_name=_TEXT, merged_name=_TEXT)

ATTENDANCE_FEEDS = _schema(*FEED_FILE, feed=_INT, received_at=_LOCAL_TIME)
MEAL_CLAIMS = _schema(*SALES_FILE, received_at=_LOCAL_TIME)
CONTACTS = _schema(
    seq=_LONG, name=_TEXT, email=_TEXT, campus=_TEXT, region=_TEXT, job_title=_TEXT
)

SCHOOLS = _schema(school_id=_LONG, campus=_TEXT, region_id=_LONG)
CODE_LISTS = _schema(
    code_id=_LONG, kind=_TEXT, label=_TEXT, state_id=_LONG, is_reimbursable=_INT
)
BULK_SALES = _schema(
    bulk_sale_id=_LONG,
    school_id=_LONG,
    meal_type_id=_LONG,
    menu_item_id=_LONG,
    transaction_date=_DATE,
    posted_at=_LOCAL_TIME,
)
BULK_SUMMARY_SALES = _schema(bulk_sale_id=_LONG, price_type_id=_LONG, meal_count=_LONG)
PERSON_SALES = _schema(
    person_sale_id=_LONG,
    buyer_school_id=_LONG,
    buyer_grade_id=_LONG,
    sale_date=_DATE,
    posted_at=_LOCAL_TIME,
)
PERSON_SALES_DETAIL = _schema(
    person_sale_id=_LONG,
    meal_type_id=_LONG,
    menu_item_id=_LONG,
    price_type_id=_LONG,
    is_meal=_INT,
    sale_count=_LONG,
)

APP_USERS = _schema(
    user_id=_LONG, display_name=_TEXT, email=_TEXT, job_title=_TEXT, modified_on=_TEXT
)
ROLE_ASSIGNMENTS = _schema(role_assignment_id=_LONG, role_id=_LONG, user_id=_LONG)
ACCESS_REQUESTS = _schema(
    seq=_LONG,
    request_type=_TEXT,
    display_name=_TEXT,
    email=_TEXT,
    job_title=_TEXT,
    role_id=_LONG,
    expiration_date=_DATE,
    requested_at=_LOCAL_TIME,
)

# Source-reported attendance is never trusted, so the column is optional.
OPTIONAL_COLUMNS = ("attendance",)

TABLES = {
    "attendance_feeds": ATTENDANCE_FEEDS,
    "meal_claims": MEAL_CLAIMS,
    "contacts": CONTACTS,
    "schools": SCHOOLS,
    "code_lists": CODE_LISTS,
    "bulk_sales": BULK_SALES,
    "bulk_summary_sales": BULK_SUMMARY_SALES,
    "person_sales": PERSON_SALES,
    "person_sales_detail": PERSON_SALES_DETAIL,
    "app_users": APP_USERS,
    "role_assignments": ROLE_ASSIGNMENTS,
    "access_requests": ACCESS_REQUESTS,
}
