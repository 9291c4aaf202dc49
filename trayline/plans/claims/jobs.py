"""Jobs that clean the sales file and record each claim's audit status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.plans.claims.audit import OVER, WITHIN, with_audit_status
from trayline.plans.claims.cleaning import clean_claims
from trayline.sources.delimited import COMMA, Records, read_delimited, write_delimited
from trayline.sources.locations import require_no_path_overlap
from trayline.sources.schemas import SALES_FILE
from trayline.sources.store import Snapshot, publish


def clean_sales_file(
    spark: SparkSession,
    sales_path: str,
    output: str,
    records: Records = Records.ONE_PER_LINE,
) -> DataFrame:
    """Clean the sales file, publish it as CSV in ``cleaned_sales``, and read it back."""
    require_no_path_overlap(spark, output, [sales_path])
    claims = clean_claims(read_delimited(spark, sales_path, SALES_FILE, COMMA, records))
    with publish(spark, output) as snapshot:
        write_delimited(claims, snapshot.new_folder("cleaned_sales"))
    cleaned_path = snapshot.path("cleaned_sales")
    return read_delimited(spark, cleaned_path, claims.schema, COMMA, Records.AS_WRITTEN)


def store_audit_status(
    claims: DataFrame, school_days: DataFrame, output: str
) -> Snapshot:
    """Publish all claims to ``claim_status`` and the unaudited subset to ``unaudited_claims``."""
    with publish(claims.sparkSession, output) as snapshot:
        snapshot.replace("claim_status", with_audit_status(claims, school_days))
        is_audited = F.col("status").isin(OVER, WITHIN)
        snapshot.replace(
            "unaudited_claims", snapshot.read("claim_status").filter(~is_audited)
        )
    return snapshot
