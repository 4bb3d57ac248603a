"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), and all but the last return exactly the columns of the
documents table. All stages accept empty input. Filter results are keyed by `doc_id`, so the
filtering stages keep rows where it is null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from playtally.llm.jaccard_join import drop_near_duplicates
from playtally.llm.packing import pack_examples
from playtally.llm.quality_classifier import filter_by_quality
from playtally.llm.quality_model import train_quality_model
from playtally.llm.quality_rules import filter_by_rules
from playtally.llm.queries import SEQUENCE_LIMITS, build_document_examples
from playtally.llm.secret_model import generate_training_samples, train_secret_model
from playtally.llm.secret_scan import mask_secrets
from playtally.llm.tables import as_documents, read_documents, read_labels
from playtally.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop rejected or blank documents."""
    docs = as_documents(docs)
    return filter_by_quality(
        docs, train_quality_model(docs, read_labels(spark, sf_dir))
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filter_by_rules(as_documents(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact copies and near-duplicates (5-word shingles, Jaccard 0.8)."""
    return drop_near_duplicates(as_documents(docs), shingle_words=5, threshold=0.8)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in `text` and recompute `n_chars` where it changed. No rows are dropped."""
    docs = as_documents(docs)
    model = train_secret_model(generate_training_samples(docs))
    masked_df = mask_secrets(docs.withColumn("original", col("text")), model)
    new_length = when(col("text") != col("original"), length("text"))
    return as_documents(
        masked_df.withColumn("n_chars", coalesce(new_length, "n_chars"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and packed position, treating null text as empty."""
    return pack_examples(build_document_examples(docs), SEQUENCE_LIMITS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_within_rules),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each in the shared workspace."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
