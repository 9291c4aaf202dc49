"""Read and write named text documents, one file per document.

Each document is the only file in ``<folder>/document_key=<key>/``. The key is a hash of the
document name, so the layout supports names of any length or character set on any file system.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName
from trayline.session import get_parallelism


def document_key(document_name: ColumnOrName) -> Column:
    """Return a document's partition key: the SHA-256 hex digest of its name."""
    return F.sha2(document_name, 256)


def write_documents(lines: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per ``document_key`` to a new directory, ordering lines by ``position``.

    Spark sorts and streams the lines, so a document does not have to fit in memory. Failed, retried
    or speculative tasks leave no partial or duplicate documents.
    """
    sorted_lines = (
        lines.repartition(get_parallelism(lines.sparkSession), "document_key")
        .sortWithinPartitions("document_key", "position")
        .select("document_key", "line")
    )
    sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy("document_key").text(
        folder
    )


def read_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a directory as rows of ``document_key`` and ``line``."""
    df = spark.read.schema("value string, document_key string").text(folder)
    return df.select("document_key", F.col("value").alias("line"))
