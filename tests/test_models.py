"""Tests that compare the models with simple baselines on held-out outcomes and check for temporal data leakage."""

from datetime import date, datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, least, lit, zeroifnull

from dunlake.functions.sql import CALLS, PHONE_SLOTS, integer, phone
from dunlake.functions.text import read_date
from dunlake.plans.campaigns.sql import ELIGIBLE_ROWS, contacts
from dunlake.plans.history.sql import STATES
from dunlake.plans.models import answering, propensity, queries, segments, uplift
from dunlake.plans.models.logistic import LogisticModel
from dunlake.plans.payments.ledger import build_ledger
from dunlake.plans.payments.sql import PAYMENT_LEDGER
from dunlake.sources.store import TableStore
from dunlake.sources.tables import read_table, table_path
from tests.support import ANSWERED, frame, run_sql, table, collect_sorted_tuples, values

JANUARY_CALLS = f"""
SELECT call_id, effective, CASE WHEN phone_number <> ''
    THEN (count(*) FILTER (effective) OVER earlier + 1) / (count(*) OVER earlier + 4) ELSE 0.25 END AS baseline
FROM ({CALLS}) WINDOW earlier AS (
    PARTITION BY phone_number ORDER BY call_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY strftime(call_day, '%Y-%m') = '2024-01'"""

MID_JANUARY_ACCOUNTS = f"""
SELECT account, account IN (
    SELECT account FROM ({PAYMENT_LEDGER}) WHERE amount > 0 AND paid_on BETWEEN '2024-01-16' AND '2024-01-29'
) AS paid, -coalesce({integer("c13")}, 2e9) AS baseline
FROM ({STATES}) WHERE snapshot_day = '2024-01-15'"""

DEBTOR_FEATURES = f"""
SELECT identificacion, CAST(sum(debt) AS BIGINT), count(*), coalesce(any_value(n_phones), 0)
FROM (SELECT identificacion, account, max(deuda_real) AS debt FROM ({ELIGIBLE_ROWS}) GROUP BY 1, 2)
LEFT JOIN (
    SELECT identificacion, count(DISTINCT contact) AS n_phones
    FROM ({contacts(ELIGIBLE_ROWS, PHONE_SLOTS, phone("contact"))}) GROUP BY 1
) USING (identificacion) WHERE identificacion <> '' GROUP BY 1"""


def join_baseline_scores(scored_df, data_dir, baseline_query):
    """Join model scores to baseline scores after asserting that both have the same keys and labels."""
    actual = scored_df.toArrow()
    expected = run_sql(data_dir, baseline_query)
    assert collect_sorted_tuples(
        actual, *actual.column_names[:2]
    ) == collect_sorted_tuples(expected, *actual.column_names[:2])
    scores_pdf = actual.to_pandas().merge(expected.to_pandas())
    assert scores_pdf.score.between(0, 1).all()
    return scores_pdf


def compute_roc_auc(scores, labels):
    """Return the ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    n_positives = labels.sum()
    n_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * n_negatives
    )


def test_answer_model_beats_per_phone_answer_rate_baseline(spark, large_sample_dir):
    scores_pdf = join_baseline_scores(
        queries.call_answer_model(spark, large_sample_dir),
        large_sample_dir,
        JANUARY_CALLS,
    )
    assert ((scores_pdf.score - scores_pdf.effective) ** 2).mean() < (
        (scores_pdf.baseline - scores_pdf.effective) ** 2
    ).mean()


def test_saved_answer_model_scores_leads_using_only_prior_days(
    spark, sample_dir, tmp_path
):
    scored_df = queries.call_answer_model(spark, sample_dir, store_dir=str(tmp_path))
    model = LogisticModel.load(TableStore(spark, str(tmp_path)), answering.MODEL_NAME)
    calls_df = read_table(spark, sample_dir, "call_results")
    training_calls_df = calls_df.where("call_time < TIMESTAMP_NTZ '2024-01-01'")
    assert model == answering.train(
        answering.build_call_examples(training_calls_df), before=date(2024, 1, 1)
    )

    leads_df = calls_df.where("date(call_time) = '2024-01-17' AND hour(call_time) = 10")
    leads_df = leads_df.select("call_id", "phone_number", "title").distinct()
    prior_calls_df = calls_df.where("call_time < TIMESTAMP_NTZ '2024-01-17'")
    lead_scores = collect_sorted_tuples(
        answering.score_leads(model, leads_df, prior_calls_df, date(2024, 1, 17), 10),
        "call_id",
        "score",
    )
    assert lead_scores and set(lead_scores) <= set(
        collect_sorted_tuples(scored_df, "call_id", "score")
    )


def test_propensity_ranks_payers_better_than_debt_age(spark, large_sample_dir):
    scores_pdf = join_baseline_scores(
        queries.payment_propensity(spark, large_sample_dir),
        large_sample_dir,
        MID_JANUARY_ACCOUNTS,
    )
    assert compute_roc_auc(scores_pdf.score, scores_pdf.paid) > compute_roc_auc(
        scores_pdf.baseline, scores_pdf.paid
    )


def test_propensity_trains_on_all_days_with_complete_label_window(spark):
    snapshots_df = table(
        spark,
        "assignment_snapshots",
        *({"c57": f"{day}/1/2024"} for day in (2, 3, 5, 6)),
    )
    assert propensity.get_training_days(snapshots_df, date(2024, 1, 19)) == [
        date(2024, 1, day) for day in (2, 3, 5)
    ]


def test_propensity_scores_do_not_depend_on_future_data(spark, sample_dir, tmp_path):
    as_of_date = date(2024, 1, 15)
    date_exprs_by_table = {
        "assignment_snapshots": read_date(col("c57")),
        "call_results": col("call_time").cast("date"),
        "payment_feeds": least(
            read_date(col("fecha")), read_date(col("fecha_aplicacion"))
        ),
    }
    for name, date_expr in date_exprs_by_table.items():
        read_table(spark, sample_dir, name).where(
            date_expr <= lit(as_of_date)
        ).write.parquet(table_path(str(tmp_path), name))
    scores = collect_sorted_tuples(
        queries.payment_propensity(spark, sample_dir, store_dir=f"{tmp_path}/store"),
        "account",
        "score",
    )
    assert scores == collect_sorted_tuples(
        queries.payment_propensity(spark, str(tmp_path)), "account", "score"
    )

    model = LogisticModel.load(TableStore(spark, f"{tmp_path}/store"), propensity.MODEL)
    snapshots_df, calls_df, feeds_df = (
        read_table(spark, sample_dir, name) for name in date_exprs_by_table
    )
    assert scores == collect_sorted_tuples(
        propensity.score_accounts(
            model, snapshots_df, calls_df, build_ledger(feeds_df), as_of_date
        )
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_models_score_all_records_in_edge_case_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    join_baseline_scores(
        queries.call_answer_model(spark, data_dir), data_dir, JANUARY_CALLS
    )
    join_baseline_scores(
        queries.payment_propensity(spark, data_dir), data_dir, MID_JANUARY_ACCOUNTS
    )
    assert collect_sorted_tuples(
        queries.debtor_segments(spark, data_dir).drop("segment")
    ) == collect_sorted_tuples(run_sql(data_dir, DEBTOR_FEATURES))
    assert None not in values(queries.discount_uplift(spark, data_dir), "uplift")


def test_empty_training_set_yields_constant_scores(spark):
    call_rows = [
        {"call_time": datetime(2024, 1, day, day), "call_status": ANSWERED}
        for day in (2, 3, 4)
    ]
    examples_df = answering.build_call_examples(
        table(spark, "call_results", *call_rows)
    )
    probability = answering.predict_answer_probability(
        answering.train(examples_df, before=date(2024, 1, 1))
    )
    assert values(examples_df.withColumn("score", probability), "score") == [0.5] * 3


def test_segments_have_lower_inertia_than_debt_quintiles(spark, large_sample_dir):
    debtors_pdf = queries.debtor_segments(spark, large_sample_dir).toArrow().to_pandas()
    log_features = np.log1p(debtors_pdf[["debt", "n_accounts", "n_phones"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(cluster_labels):
        return (
            (
                (
                    scaled_features
                    - scaled_features.groupby(cluster_labels).transform("mean")
                )
                ** 2
            )
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(debtors_pdf.segment).mean()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and (nearest_centroid == debtors_pdf.segment).mean() > 0.98
    )
    assert compute_inertia(debtors_pdf.segment) < compute_inertia(
        pd.qcut(debtors_pdf.debt.rank(method="first"), 5, labels=False)
    )


@pytest.mark.parametrize(
    "debts, expected", [([5, 5], [0, 0]), ([5, 5, 900], [0, 0, 1])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, debts, expected
):
    debtors_df = frame(
        spark,
        "debt bigint, n_accounts bigint, n_phones bigint",
        [(debt, 1, 0) for debt in debts],
    )
    assert values(segments.segment(debtors_df), "segment") == expected


def test_uplift_recovers_simulated_effect_despite_confounding(spark):
    # Synthetic accounts confounded by debt age: old debts pay less often, get most offers, and are the only responders.
    payment_probabilities = {
        ("30", "0"): 0.6,
        ("30", "30"): 0.6,
        ("castigo", "0"): 0.05,
        ("castigo", "30"): 0.4,
    }
    rng = Random(4)
    cohorts = rng.choices(list(payment_probabilities), weights=[4, 1, 1, 4], k=4000)
    accounts = [
        {"cuenta": str(i), "marca": stage, "descuento": discount}
        for i, (stage, discount) in enumerate(cohorts)
    ]
    payer_ids = [
        i
        for i, cohort in enumerate(cohorts)
        if rng.random() < payment_probabilities[cohort]
    ]
    payments = [
        {"cuenta": str(i), "pago": str(1000 - 10 * int(cohorts[i][1]))}
        for i in payer_ids
    ]
    ledger_df = build_ledger(table(spark, "payment_feeds", *payments))
    portfolio_df = table(spark, "portfolio", *accounts)
    snapshots_df = table(spark, "assignment_snapshots")

    examples_df = uplift.build_recovery_examples(
        portfolio_df, snapshots_df, ledger_df, date(2024, 2, 1)
    )
    naive_means = dict(
        collect_sorted_tuples(
            examples_df.groupBy("discount_pct").agg(avg(zeroifnull("paid")))
        )
    )
    estimates_df = uplift.estimate_uplift(uplift.train(examples_df), examples_df, 30)
    assert naive_means[30] < naive_means[0]
    assert collect_sorted_tuples(
        estimates_df.groupBy("marca", "offer").agg(avg(col("uplift").cast("double")))
    ) == [
        ("30", False, pytest.approx(0.6 * 700 - 600, abs=60)),
        ("castigo", True, pytest.approx(0.4 * 700 - 50, abs=60)),
    ]
