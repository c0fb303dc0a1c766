"""Test water-filling targets against hand-computed values and bisection, and check that samples meet them."""

from collections import Counter, defaultdict

import pytest

from dunlake.llm import queries, sql
from dunlake.llm.mixing import cyclic_weights, plan_mix, compute_word_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_table, frame, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def solve_targets_by_bisection(sizes, weights, budget):
    low, high = 0.0, float(budget)
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            source: min(2 * size, level * weights[source])
            for source, size in sizes.items()
        }
        low, high = (level, high) if sum(targets.values()) < budget else (low, level)
    return targets


def test_redistributes_excess_until_no_source_exceeds_cap(spread_spark):
    sources = ["a"] * 10 + ["b"] * 30 + [None] * 60
    docs = with_conflicting_columns(
        frame(
            spread_spark,
            DOCUMENTS_SCHEMA,
            [(n, source, "word") for n, source in enumerate(sources)],
        )
    )
    mix = plan_mix(
        compute_word_counts(docs),
        frame(spread_spark, WEIGHTS_SCHEMA, [("a", 5.0), ("b", 2.0), (None, 1.0)]),
        1.5,
        2,
    )
    assert set(collect_sorted_tuples(mix.with_copies(docs), "source", "target")) == {
        ("a", 20.0),
        ("b", 60.0),
        (None, 70.0),
    }

    sampled = mix.sample(docs)
    assert sampled.columns == docs.columns and "Python" not in get_physical_plan(
        sampled
    )
    rows = collect_sorted_tuples(sampled)
    assert Counter(row[1] for row in rows) == {"a": 20, "b": 60, None: 70}
    assert (
        set(rows) == set(collect_sorted_tuples(docs))
        and max(Counter(rows).values()) == 2
    )


def test_sample_documents(spark, spread_spark, sample_dir):
    actual = queries.source_mix(spark, sample_dir).toArrow()
    expected = run_corpus_sql(sample_dir, "documents", sql.WORD_SIZES)
    assert_same_table(actual.select(expected.column_names), expected)
    assert_same_table(queries.source_mix(spread_spark, sample_dir).toArrow(), actual)

    source_by_doc_id = {
        row["doc_id"]: row["source"]
        for row in read_sample_rows(sample_dir, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in actual.to_pylist():
        rows_by_source[source_by_doc_id[row["doc_id"]]].append(row)
    sizes = {
        source: rows[0]["source_size"]
        for source, rows in sorted(rows_by_source.items())
    }
    targets = solve_targets_by_bisection(
        sizes, dict(zip(sizes, [5, 2, 1] * len(sizes))), 1.5 * sum(sizes.values())
    )
    for source, rows in rows_by_source.items():
        assert rows[0]["target"] == pytest.approx(targets[source])
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = frame(
        spark, "source string", [(source,) for source in (None, "é", "a", "a", "Z", "")]
    )
    assert collect_sorted_tuples(cyclic_weights(docs, (5, 2, 1))) == [
        ("", 5.0),
        ("Z", 2.0),
        ("a", 1.0),
        ("é", 5.0),
        (None, 2.0),
    ]


def test_edge_case_rows_and_infeasible_budget(spark):
    rows = [(n, "", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "x y"),
        (None, None, "x y"),
        (90, "blank", None),
        (91, "unweighted", "z"),
    ]
    word_counts = compute_word_counts(frame(spark, DOCUMENTS_SCHEMA, rows))
    weights = frame(
        spark,
        WEIGHTS_SCHEMA,
        [("", 1.0), ("", 1.0), (None, 1.0), ("blank", 1.0), ("unweighted", None)],
    )
    assert collect_sorted_tuples(
        plan_mix(word_counts, weights, 9, 3).with_copies(word_counts),
        "doc_id",
        "size",
        "copies",
    ) == [
        *(
            (n, len((text or "").encode().split()), 3)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (90, 0, 0),
        (91, 1, 0),
        (None, 2, 3),
        (None, 2, 3),
    ]


def test_empty_input(spark):
    docs = frame(spark, DOCUMENTS_SCHEMA, [])
    assert (
        collect_sorted_tuples(
            queries.plan_production_mix(compute_word_counts(docs)).sample(docs)
        )
        == []
    )
