"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from trayline.llm.corpus import read_corpus
from trayline.llm.exact_dedup import drop_exact_duplicates
from trayline.llm.jaccard import drop_near_duplicates
from trayline.llm.mixing import resample_sources
from trayline.llm.quality import keep_good_documents
from trayline.llm.tokenizing import encode_documents
from trayline.session import materialize, new_scratch_path, temporary_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return keep_good_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampled documents keep their IDs."""
    return resample_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs. Null texts produce no tokens."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_path)
    return docs
