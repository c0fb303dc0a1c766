"""Training data pipeline: quality filtering, near-duplicate removal, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the full output of the
previous stage. All stages except the last return rows of ``docs`` with every column preserved, regardless of its name.
In every stage, null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from dunlake.llm import queries
from dunlake.llm.mixing import compute_word_counts
from dunlake.llm.simhash import drop_near_duplicates
from dunlake.sources.scratch import stage_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the classifier on labeled documents and drop any document it rejects. Keep all if there are no labels."""
    model = queries.train_quality_classifier(
        queries.compute_document_statistics(docs),
        queries.read_corpus(spark, sf_dir, "labels"),
    )
    return model.accepted(docs, queries.LEAST_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, choosing the smallest ID. Rows with a null ID are retained."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their ID; null counts as its own source."""
    return queries.plan_production_mix(compute_word_counts(docs)).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, including duplicates, and return its token count and digests of both results."""
    return queries.compute_encoding_digests(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
