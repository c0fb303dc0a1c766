"""Corpus-level queries that run the LLM data operators with production settings.

A corpus is a directory of Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    crc32,
    lit,
    localtimestamp,
    lower,
    lpad,
    octet_length,
    sha2,
    zeroifnull,
)

from dunlake.llm.bpe import ID_BYTES, Vocabulary, encode_documents
from dunlake.llm.capture_index import merge_index
from dunlake.llm.embedding_dedup import group_similar_embeddings
from dunlake.llm.mixing import MixPlan, cyclic_weights, plan_mix, compute_word_counts
from dunlake.llm.quality import QualityModel, fit_quality_model
from dunlake.llm.sharding import assign_shards
from dunlake.llm.simhash import simhash_groups
from dunlake.llm.text_statistics import text_statistics
from dunlake.llm.token_counts import count_tokens
from dunlake.llm.warc import read_captures, write_archives
from dunlake.sources.scratch import create_scratch_folder, stage_as_parquet
from dunlake.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MIN_COSINE_SIMILARITY = 0.9
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
LEAST_QUALITY, N_FOLDS = 0.3, 5
N_SHARDS = 8
SHARD_DIMENSIONS = ("source", "lang", "size")
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the model's context window."""
    counts = count_tokens(read_corpus(spark, data_dir, "documents"), PIECE_MODEL)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's similarity links, its duplicate group, and whether it is the group's representative."""
    return group_similar_embeddings(
        read_corpus(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, along with its source's size and target."""
    word_counts = compute_word_counts(read_corpus(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return (
        plan_production_mix(word_counts)
        .with_copies(word_counts)
        .select("doc_id", "size", "source_size", "target", sampled_words, "copies")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it is in the holdout set."""
    features = compute_document_statistics(read_corpus(spark, data_dir, "documents"))
    model = train_quality_classifier(features, read_corpus(spark, data_dir, "labels"))
    scored = features.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= LEAST_QUALITY).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for verification at load time."""
    size = (zeroifnull(octet_length("text")).cast("long") + 1).alias("size")
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    docs = read_corpus(spark, data_dir, "documents")
    metadata = stage_as_parquet(docs.select("doc_id", "source", "lang", size, checksum))
    return assign_shards(metadata, SHARD_DIMENSIONS, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages with the current timestamp, merge the index, and use it to read back each record's metadata."""
    archive_dir = out_dir or create_scratch_folder(spark, "archives")
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir, now)
    records = read_captures(merge_index(spark, archive_dir), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash_groups(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return compute_encoding_digests(read_corpus(spark, data_dir, "documents"))


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Compute the text ``statistics`` for each ``doc_id`` and stage the result to avoid recomputation."""
    return stage_as_parquet(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )


def train_quality_classifier(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the classifier on the labelled documents, holding out a fifth of them by the CRC32 of ``doc_id``."""
    train_labels = (
        labels.filter(~_is_held_out())
        .select("doc_id", col("quality").alias("label"))
        .distinct()
    )
    return fit_quality_model(features.join(train_labels, "doc_id"))


def plan_production_mix(word_counts: DataFrame) -> MixPlan:
    """Build the mix plan with sources weighted by ``SOURCE_WEIGHTS``."""
    return plan_mix(
        word_counts, cyclic_weights(word_counts, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def compute_encoding_digests(docs: DataFrame) -> DataFrame:
    """Compute the token counts and digests of :func:`bpe_round_trip` for the given documents."""
    return encode_documents(
        docs, Vocabulary.load(BYTE_RANKS), with_decoded=True
    ).select(
        "doc_id",
        (octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % N_FOLDS == 0
