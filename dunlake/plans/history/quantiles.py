"""Distribution of assigned debt, used to review the debt bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from dunlake.functions.dates import format_month, month_start
from dunlake.functions.text import read_amount, read_date
from dunlake.operators.columns import with_columns_no_pushdown
from dunlake.rules import ORIGINS
from dunlake.schemas import RawColumns

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_debt_quantiles(
    snapshots: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper percentiles of debt by month and origin, including duplicate rows.

    Each result is an observed value within ``rank_error`` of the target rank. Tasks shuffle small sketches, not rows.
    """
    debts = with_columns_no_pushdown(
        snapshots.filter(col(RawColumns.ORIGIN).isin(*ORIGINS)),
        month=month_start(read_date(col(RawColumns.SNAPSHOT_DATE))),
        debt=read_amount(col(RawColumns.DEBT)),
    ).dropna(subset=["month", "debt"])
    approx_quantiles = percentile_approx(
        "debt", list(_QUANTILES.values()), int(1 / rank_error)
    )
    stats = debts.groupBy("month", RawColumns.ORIGIN).agg(
        count("*").alias("n_rows"), approx_quantiles.alias("quantiles")
    )
    return stats.select(
        format_month(col("month")).alias("mes"),
        col(RawColumns.ORIGIN).alias("origen"),
        "n_rows",
        *(col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
