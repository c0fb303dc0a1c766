"""Near-duplicate text detection using MinHash LSH to avoid an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    bit_count,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    struct,
    xxhash64,
)

from dunlake.operators.columns import with_columns_no_pushdown
from dunlake.operators.skew import (
    LookupTable,
    get_hot_key_threshold,
    detect_hot_keys,
    salted_join,
)
from dunlake.sources.scratch import truncate_lineage

_HASHES_PER_BAND = 8
_FALSE_NEGATIVE_RATE = 0.002
_LARGE_BUCKET_THRESHOLD = 16
_ROUNDING_MARGIN = 1e-9


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def find_similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Find pairs ``text_a`` < ``text_b`` in a one-column table with trigram Jaccard ``similarity`` >= ``threshold``.

    MinHash banding puts similar texts in the same bucket. The false negative rate is 0.2% at the threshold and much
    lower for more similar pairs. Texts with a long common substring produce large buckets, which are prefix-filtered
    on rare trigrams rather than truncated, so no pair is lost. Exact similarity is then computed for every candidate.
    """
    if not 0.6 <= threshold < 1:
        raise ValueError("The threshold must be at least 0.6 and below 1")
    # The input column may be an expensive expression, so keep the filter from re-evaluating it.
    valid_texts = with_columns_no_pushdown(
        texts.toDF("given"), text=col("given")
    ).filter(length("text") >= 3)
    with_ids = (
        valid_texts.select("text")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    sketches = truncate_lineage(
        with_ids.withColumn("sketch", _minhash_sketch(col("text"), threshold))
    )
    corpus = sketches.select("text", "id")

    member = struct(
        "id", "sketch.bits", (length("text") - 2).alias("most_trigrams")
    ).alias("member")
    members = sketches.select(member, explode("sketch.buckets").alias("bucket"))
    shared_buckets = LookupTable(
        members.groupBy("bucket").count().filter(col("count") > 1), ["bucket"]
    )
    members = truncate_lineage(shared_buckets.join(members))
    is_large = col("count") > _LARGE_BUCKET_THRESHOLD

    small_buckets = members.filter(~is_large).drop("count")
    large_buckets = members.filter(is_large)
    pairs = small_buckets.toDF("a", "bucket").join(
        small_buckets.toDF("b", "bucket").hint("merge"), "bucket"
    )
    candidates = pairs.filter(col("a.id") < col("b.id")).select("a", "b")
    if not large_buckets.isEmpty():
        candidates = candidates.unionByName(
            _prefix_filter_pairs(large_buckets, corpus, threshold)
        )
    return _compute_jaccard(_bitmap_filter_pairs(candidates, threshold), corpus).filter(
        col("similarity") >= threshold
    )


def _minhash_sketch(text: Column, threshold: float) -> Column:
    """Compute a text's LSH ``buckets``, one per MinHash band, and ``bits``, a 64-bit bitmap of its trigram hashes."""
    n_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=(n_bands, _HASHES_PER_BAND), dtype=np.uint32
        )
        | 1
    )
    mix_constant = np.uint64(0x9E3779B97F4A7C15)

    # Defined locally so that it is serialized with the job and executors do not need this package installed.
    @arrow_udf("struct<buckets: array<bigint>, bits: bigint>")
    def sketch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        hash_state = np.uint64(0)
        for char_slice in (slice(0, -2), slice(1, -1), slice(2, None)):
            code_points = np.frombuffer(
                "".join(text[char_slice] for text in texts).encode("utf-32-le"),
                np.uint32,
            )
            hash_state = (hash_state ^ (hash_state >> 32) ^ code_points) * mix_constant
        hashes = ((hash_state ^ (hash_state >> 32)) * mix_constant >> 32).astype(
            np.uint32
        )
        offsets = np.cumsum([0, *(len(text) - 2 for text in texts[:-1])])

        keys = np.empty((len(texts), n_bands), dtype=np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            key = np.full(len(texts), band, dtype=np.uint64)
            for multiplier in band_multipliers:
                key = key * mix_constant + np.minimum.reduceat(
                    hashes * multiplier, offsets
                )
            keys[:, band] = key
        buckets = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * n_bands, keys.ravel().view(np.int64)
        )
        bits = np.bitwise_or.reduceat(np.uint64(1) << (hashes % 64), offsets).view(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [buckets, pa.array(bits)], ["buckets", "bits"]
        )

    return sketch(text)


def _prefix_filter_pairs(
    large_buckets: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    """Generate candidate pairs within large buckets by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

    With trigrams sorted by ascending frequency, a pair that meets the threshold must share one between a short prefix
    of the larger text and an even shorter prefix of the smaller. Texts that share only boilerplate are never paired.
    """
    large_buckets = large_buckets.withColumn("id", col("member.id"))
    texts = corpus.join(large_buckets.select("id").distinct(), "id", "left_semi")
    tokens = texts.select("id", explode(trigrams(col("text"))).alias("token"))
    with_freq = LookupTable(
        tokens.groupBy("token").agg(count("*").alias("frequency")), ["token"]
    ).join(tokens)
    window = Window.partitionBy("id")
    ranked = with_freq.withColumns(
        {
            "size": count("*").over(window),
            "n_rarer": row_number().over(window.orderBy("frequency", "token")) - 1,
        }
    )

    def is_in_prefix(fraction: float) -> Column:
        return col("n_rarer") <= col("size") * fraction + _ROUNDING_MARGIN

    prefixes = large_buckets.join(ranked.filter(is_in_prefix(1 - threshold)), "id")
    prefixes = truncate_lineage(
        prefixes.withColumns(
            {"bucket": xxhash64("bucket", "token"), "rank": struct("size", "id")}
        )
    )
    larger = prefixes.select("bucket", "member", "rank").toDF("bucket", "a", "rank_a")
    smaller = prefixes.filter(is_in_prefix(_max_unshared_fraction(threshold))).select(
        "bucket", "member", "rank"
    )
    # The pair count is quadratic in bucket size, so use the square root of the hot key threshold.
    is_hot = detect_hot_keys(
        prefixes, ["bucket"], math.isqrt(get_hot_key_threshold(prefixes.sparkSession))
    )
    pairs = salted_join(
        larger, smaller.toDF("bucket", "b", "rank_b").hint("merge"), ["bucket"], is_hot
    )
    return pairs.filter(col("rank_b") < col("rank_a")).select("a", "b")


def _bitmap_filter_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return distinct candidate id pairs, pruning those whose bitmaps differ too much to meet the threshold."""
    hamming_distance = bit_count(col("a.bits").bitwiseXOR(col("b.bits")))
    max_distance = (
        col("a.most_trigrams") + col("b.most_trigrams")
    ) * _max_unshared_fraction(threshold) + _ROUNDING_MARGIN
    ids = least("a.id", "b.id").alias("id_a"), greatest("a.id", "b.id").alias("id_b")
    return candidates.filter(hamming_distance <= max_distance).select(*ids).distinct()


def _max_unshared_fraction(threshold: float) -> float:
    """Return the maximum symmetric difference of two similar trigram sets, as a fraction of their summed sizes."""
    return (1 - threshold) / (1 + threshold)


def _compute_jaccard(candidates: DataFrame, corpus: DataFrame) -> DataFrame:
    pairs = candidates.join(corpus.toDF("one", "id_a"), "id_a").join(
        corpus.toDF("other", "id_b"), "id_b"
    )
    pairs = with_columns_no_pushdown(
        pairs, of_one=trigrams(col("one")), of_other=trigrams(col("other"))
    )
    n_shared = col("n_shared")
    return with_columns_no_pushdown(
        pairs, n_shared=size(array_intersect("of_one", "of_other"))
    ).select(
        least("one", "other").alias("text_a"),
        greatest("one", "other").alias("text_b"),
        (n_shared / (size("of_one") + size("of_other") - n_shared)).alias("similarity"),
    )
