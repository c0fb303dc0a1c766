"""Segment debtors by debt, account count and phone count, for planning contact strategies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from dunlake.operators.contacts import unpivot_phones
from dunlake.plans.campaigns.eligibility import filter_eligible_rows
from dunlake.schemas import PHONE_SLOTS
from dunlake.sources.scratch import truncate_lineage

_FEATURE_COLUMNS = ("debt", "n_accounts", "n_phones")


def build_debtor_features(portfolio: DataFrame) -> DataFrame:
    """Return each debtor's total collectable debt, account count and distinct phone count."""
    debtor_key = "identificacion"
    eligible_rows = filter_eligible_rows(portfolio, reading=PHONE_SLOTS).filter(
        col(debtor_key) != ""
    )
    accounts = eligible_rows.groupBy(debtor_key, "account").agg(
        F.max("deuda_real").alias("debt")
    )
    debts = accounts.groupBy(debtor_key).agg(
        F.sum("debt").alias("debt"), count("*").alias("n_accounts")
    )
    phone_counts = (
        unpivot_phones(eligible_rows, PHONE_SLOTS)
        .groupBy(debtor_key)
        .agg(count_distinct("contact").alias("n_phones"))
    )
    return debts.join(phone_counts.hint("merge"), debtor_key, "left").fillna(
        {"n_phones": 0}
    )


def segment(debtors: DataFrame, n_segments: int = 5) -> DataFrame:
    """Add a k-means ``segment`` to the output of :func:`build_debtor_features`, numbered from 0 by ascending debt.

    Features are log-transformed and standardised so that neither the scale of peso amounts nor an outlier dominates.
    Debtors with identical features are clustered as one weighted point.
    """
    debtors = truncate_lineage(debtors)
    features = _standardise_features(debtors)
    if not features:
        return debtors.withColumn("segment", lit(0))
    weighted_points = (
        debtors.groupBy(*_FEATURE_COLUMNS)
        .count()
        .select(array_to_vector(array(*features)).alias("features"), "count")
    )
    model = KMeans(k=n_segments, weightCol="count", maxIter=50, tol=0.005, seed=0).fit(
        truncate_lineage(weighted_points)
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return debtors.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _standardise_features(debtors: DataFrame) -> list[Column]:
    """Return the log-transformed features scaled to mean 0 and variance 1, dropping constant features."""
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    stats = debtors.agg(
        *(
            struct(F.min(feature) < F.max(feature), avg(feature), stddev_pop(feature))
            for feature in log_features
        )
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (has_variance, mean, stddev) in zip(log_features, stats)
        if has_variance
    ]
