"""Queries that run each operator on a full table in a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from playtally.llm.byte_bpe import Vocabulary, decode_documents, encode_documents
from playtally.llm.conversations import build_conversation_examples
from playtally.llm.examples import make_examples
from playtally.llm.jaccard_join import cluster_near_duplicates
from playtally.llm.language_id import identify_languages, train_language_model
from playtally.llm.packing import SequenceLimits, pack_examples
from playtally.llm.quality_classifier import classify_quality
from playtally.llm.quality_model import train_quality_model
from playtally.llm.quality_rules import evaluate_quality_rules
from playtally.llm.secret_model import generate_training_samples, train_secret_model
from playtally.llm.secret_scan import BASE_RULES, MODEL_KIND, scan_secrets
from playtally.llm.sharding import assign_shards, build_uniform_topology, select_shard
from playtally.llm.tables import (
    read_conversations,
    read_documents,
    read_embeddings,
    read_labels,
    get_tokenizer_path,
)
from playtally.llm.token_counts import count_tokens
from playtally.llm.vector_search import build_index, search

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

# Every token of a plain document contributes to the loss, so a lower limit would only add padding.
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)

# Cap conversations and response tokens so that fine-tuning sequences are weighted more evenly.
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=8, loss_tokens=1536)

QUERY_EVERY, NEIGHBOURS = 20, 20
SHARDS, RECORD_HEADER_BYTES = 24, 8


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality_rules(read_documents(spark, sf_dir)).withColumn(
        "outliers", array_join("outliers", ",")
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of pattern matches."""
    docs = read_documents(spark, sf_dir)

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    model = train_secret_model(generate_training_samples(docs))
    return scan_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *map(count_spans, BASE_RULES),
        sha2(format_spans(filter_spans(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(MODEL_KIND),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents `held_out` from training."""
    docs = read_documents(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, sf_dir), shingle_words=3, threshold=0.9
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from its text, its source and its language within that source."""
    docs = read_documents(spark, sf_dir)
    return classify_quality(docs, train_quality_model(docs, read_labels(spark, sf_dir)))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, setting `over_limit` if it exceeds the context size."""
    counts = count_tokens(
        read_documents(spark, sf_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def build_document_examples(docs: DataFrame) -> DataFrame:
    """Convert documents into training examples that fit the production sequence limits."""
    return make_examples(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_LIMITS
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    examples = build_document_examples(read_documents(spark, sf_dir))
    packed_examples = pack_examples(
        examples.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LIMITS
    )
    return packed_examples.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def instruction_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each conversation's token ids, loss mask and position in the fine-tuning sequences."""
    turns = read_conversations(spark, sf_dir)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    examples = build_conversation_examples(
        turns, tokenizer_path, END_ID, INSTRUCTION_LIMITS
    )
    return pack_examples(examples, INSTRUCTION_LIMITS, key=("conv_id", "start"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(ENCODING_RANKS))
    encoded = encode_documents(read_documents(spark, sf_dir), vocabulary)
    passthrough_columns = ["doc_id", "n_tokens", "ids_sha256"]
    encoded_with_hash = encoded.withColumn("ids_sha256", sha2("ids", 256))
    decoded = decode_documents(encoded_with_hash, vocabulary, passthrough_columns)
    return decoded.select(
        *passthrough_columns, sha2("decoded", 256).alias("decoded_sha256")
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for every 20th vector id."""
    vectors = read_embeddings(spark, sf_dir)
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return search(build_index(vectors), query_vectors, NEIGHBOURS)


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards by id, and its shard after scaling to 25."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    records = read_documents(spark, sf_dir).select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(records, build_uniform_topology(SHARDS))
    return assignments.withColumn(
        "grown_shard", select_shard("doc_id", build_uniform_topology(SHARDS + 1))
    )
