"""Tests for reusable operators against brute-force results, including with a hot key holding a third of the rows."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from dunlake.operators.actions import collect_bounded
from dunlake.operators.columns import (
    BLANK,
    MissingColumnsError,
    apply_layout,
    cast_to_strings,
    require_columns,
)
from dunlake.operators.components import connected_components
from dunlake.operators.contacts import (
    chunk_rows,
    collect_smallest_values,
    phone_slots,
    unpivot_phones,
)
from dunlake.operators.ranking import (
    first_row_per_key,
    running_sums,
    with_global_row_number,
)
from dunlake.operators.similarity import find_similar_pairs
from dunlake.operators.skew import LookupTable, detect_hot_keys
from dunlake.operators.time_joins import time_range_join
from tests.support import (
    frame,
    brute_force_similar_pairs,
    collect_sorted_tuples,
    values,
)


def skewed(spark, n_rows):
    return spark.range(n_rows, numPartitions=6).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )


def get_physical_plan(df):
    return str(df._jdf.queryExecution().executedPlan())


def test_require_columns_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="marca, origen$"):
        require_columns(
            frame(spark, "CUENTA string", []), ["marca", "cuenta", "origen", "marca"]
        )


def test_layout_supports_swapped_names_and_special_characters(spark):
    df = frame(spark, "a string, `No.Movil` string", [("1", "2")])
    result_df = apply_layout(df, {"a": "No.Movil", "**": BLANK, "No.Movil": "a"})
    assert (result_df.columns, collect_sorted_tuples(result_df)) == (
        ["a", "**", "No.Movil"],
        [("2", "", "1")],
    )


def test_cast_to_strings_formats_numbers_and_dates(spark):
    typed_df = frame(
        spark,
        "a double, b double, c double, d date",
        [(3100000001.0, 12345678.5, None, date(2024, 1, 5))],
    )
    assert collect_sorted_tuples(cast_to_strings(typed_df)) == [
        ("3100000001", "12345678.50", None, "2024-01-05")
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 forms"):
        collect_bounded(spark.range(3), 2, "forms")


def test_pivot_and_unpivot_preserve_distinct_phones(spark):
    long_df = frame(
        spark,
        "key string, phone string",
        [("a", "3100000002"), ("a", "3100000001"), ("a", "3100000002")],
    )
    wide_df = collect_smallest_values(long_df, "key", col("phone"), 3, "phones").select(
        *phone_slots(col("phones"), 3)
    )
    assert collect_sorted_tuples(wide_df) == [("3100000001", "3100000002", "")]
    assert values(unpivot_phones(wide_df, wide_df.columns), "contact") == [
        "3100000001",
        "3100000002",
    ]


def test_chunk_rows_keeps_all_elements_and_drops_empty_arrays(spark):
    df = frame(
        spark, "n int, items array<int>", [(0, []), (3, [1, 2, 3]), (4, [1, 2, 3, 4])]
    )
    assert collect_sorted_tuples(chunk_rows(df, "items", 3)) == [
        (3, [1, 2, 3]),
        (4, [1, 2, 3]),
        (4, [4]),
    ]


def test_first_row_per_key_reduces_before_the_shuffle(spark):
    deduplicated_df = first_row_per_key(skewed(spark, 9), ["key"], [desc("id")])
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert values(deduplicated_df, "id") == [1, 2, 4, 5, 6, 7, 8]


def test_global_row_numbers_are_contiguous_across_partitions(spread_spark):
    numbered_df = with_global_row_number(skewed(spread_spark, 300), ["key", desc("id")])
    expected_ids = sorted(
        range(300), key=lambda row_id: (row_id if row_id % 3 else 0, -row_id)
    )
    assert collect_sorted_tuples(numbered_df, "position", "id") == list(
        enumerate(expected_ids, 1)
    )


def test_running_sums_match_brute_force_for_bucketed_and_unbucketed_keys(spread_spark):
    rng = Random(0)
    rows = [
        (rng.choice("aab"), rng.randrange(40), rng.randint(-3, 3)) for _ in range(200)
    ]
    time_bucket = when(col("key") == "a", floor(col("time") / 7))
    events_df = frame(spread_spark, "key string, time int, step int", rows)
    result_df = running_sums(
        events_df, ["key"], ["time"], {"level": col("step")}, time_bucket
    )
    expected = [
        (
            *row,
            sum(step for key, time, step in rows if key == row[0] and time <= row[1]),
        )
        for row in rows
    ]
    assert collect_sorted_tuples(result_df, "key", "time", "step", "level") == sorted(
        expected
    )


def test_hot_keys_are_detected_without_counting_every_row(spark):
    df = skewed(spark, 600_000)
    assert values(
        df.filter(detect_hot_keys(df, ["key"])).select("key").distinct(), "key"
    ) == [0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either_spark, how):
    df = skewed(either_spark, 90).withColumn("key", nullif("key", lit(4)))
    labels_df = frame(
        either_spark,
        "key bigint, label string",
        [(0, "hot"), (2, "cold"), (None, "none"), (999, "unused")],
    )
    joined_df = LookupTable(labels_df, ["key"]).join(df, how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(labels_df, "key", how), *joined_df.columns
    )


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(spread_spark):
    df = skewed(spread_spark, 900)
    joined_df = LookupTable(df.select("key").distinct(), ["key"]).join(df)
    rows_per_partition = Counter(
        values(
            joined_df.withColumn("task", spark_partition_id()).filter("key = 0"), "task"
        )
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert rows_per_partition.total() == 300 and len(rows_per_partition) > 1


@pytest.mark.parametrize("salted", [False, True])
def test_time_range_join_matches_each_pair_once_with_inclusive_bounds(
    spread_spark, salted
):
    rng, hour = Random(1), timedelta(hours=1)
    events = [
        (rng.choice("aab"), datetime(2024, 1, 1) + hour * rng.randrange(30))
        for _ in range(80)
    ]
    left_rows, right_rows = events[:40], events[40:]
    joined_df = time_range_join(
        frame(spread_spark, "key string, paid timestamp_ntz", left_rows),
        frame(spread_spark, "key string, called timestamp_ntz", right_rows).repartition(
            4
        ),
        ["key"],
        "paid",
        "called",
        before=hour * 2,
        after=hour * 3,
        skewed=salted,
    )
    expected = [
        (left_key, paid_at, called_at)
        for left_key, paid_at in left_rows
        for right_key, called_at in right_rows
        if left_key == right_key and -2 <= (called_at - paid_at) / hour <= 3
    ]
    assert collect_sorted_tuples(joined_df, "key", "paid", "called") == sorted(expected)


def test_connected_components_handles_long_chain_star_and_pairs(spark):
    nodes = Random(2).sample(range(10_000), 700)
    components = [nodes[:400], nodes[400:600], *zip(nodes[600::2], nodes[601::2])]
    edges = [
        *pairwise(components[0]),
        *((components[1][0], leaf) for leaf in components[1]),
        *components[2:],
        *components[2:],
    ]
    nodes_by_component = defaultdict(list)
    for node, component_id in collect_sorted_tuples(
        connected_components(frame(spark, "a int, b int", edges))
    ):
        nodes_by_component[component_id].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, components))


def test_similar_pairs_have_no_false_positives_and_high_recall_with_skewed_buckets(
    spark,
):
    rng = Random(3)

    def make_random_word(length):
        return "".join(rng.choices("ABCDEFGHIJKLMNÑOPQRSTUVWXYZ", k=length))

    person_names = [
        f"{make_random_word(7)} {make_random_word(9)} {make_random_word(12)}"
        for _ in range(150)
    ]
    business_names = [
        f"COMERCIALIZADORA NACIONAL DE VIVERES {make_random_word(rng.randint(3, 8))}"
        for _ in range(200)
    ]
    names = [
        *person_names,
        *person_names,
        *(name[:-2] + make_random_word(2) for name in person_names),
        *business_names,
        "AAA",
        "AAAA",
        "AB",
        "",
        None,
    ]
    actual = collect_sorted_tuples(
        find_similar_pairs(frame(spark, "name string", zip(names)), 0.8)
    )
    expected = brute_force_similar_pairs(names, 0.8)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected) > 150
