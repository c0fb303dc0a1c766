"""Account master and history tables, loaded incrementally from snapshots that may be late, duplicated or corrected.

Loads are idempotent, and neither table depends on how the files are batched or ordered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from dunlake.functions.dates import week_start
from dunlake.operators.skew import LookupTable
from dunlake.plans.history.states import (
    STATE_KEY,
    get_latest_records,
    aggregate_last_state,
    snapshot_rows,
)
from dunlake.sources.revisions import VersionedTable
from dunlake.sources.scratch import truncate_lineage
from dunlake.sources.store import TableStore

MASTER_TABLE = "account_master"
_STATES_TABLE = "snapshot_rows"
_OPEN_VERSIONS_TABLE = "open_versions"
_CLOSED_VERSIONS_TABLE = "closed_versions"

_ATTRIBUTE_COLUMNS = ("identificacion", "origen", "stage", "debt")


def load_master(store: TableStore, snapshots: DataFrame) -> None:
    """Upsert accounts. Late-arriving rows may move ``first_day`` earlier but never overwrite a newer state."""
    state_columns = ("snapshot_day", "row_id", *_ATTRIBUTE_COLUMNS)

    def deduplicate_accounts(df: DataFrame) -> DataFrame:
        accounts = df.groupBy("account").agg(
            F.min("first_day").alias("first_day"),
            aggregate_last_state(*state_columns).alias("last"),
        )
        return accounts.select("account", "first_day", "last.*")

    batch = snapshot_rows(snapshots).select(
        "account", col("snapshot_day").alias("first_day"), *state_columns
    )
    store.fold_in(MASTER_TABLE, batch, deduplicate_accounts)
    store.commit()


def read_master(store: TableStore) -> DataFrame:
    """Return each account's latest state and whether it appears in the latest snapshot."""
    accounts = store.read(MASTER_TABLE).select(
        "account",
        *_ATTRIBUTE_COLUMNS,
        "first_day",
        col("snapshot_day").alias("last_day")
    )
    return accounts.withColumn(
        "is_assigned", col("last_day") == accounts.select(F.max("last_day")).scalar()
    )


def load_history(store: TableStore, snapshots: DataFrame) -> None:
    """Update the SCD Type 2 history of each account's stage and debt.

    New days only extend or close an account's open version, which is stored separately from the closed ones. Late or
    corrected rows can split or merge any versions, so snapshot rows are also stored and only the affected accounts
    are rebuilt from them. Nothing is written for accounts without new rows.
    """
    open_table, closed_table = _get_version_tables(store)
    batch = snapshot_rows(snapshots).select(*STATE_KEY, "row_id", "stage", "debt")
    states = store.append_unseen(
        _STATES_TABLE, batch, [*STATE_KEY, "row_id"], week_start(col("snapshot_day"))
    ).rows
    periods = _convert_to_periods(states)
    stale_keys = None
    if open_table.exists():
        batch_accounts = LookupTable(
            states.groupBy("account").agg(F.min("snapshot_day").alias("first_new_day")),
            ["account"],
        )
        open_versions = truncate_lineage(batch_accounts.join(open_table.read()))
        is_late = col("first_new_day") <= col("last_day")
        late_accounts = LookupTable(
            open_versions.filter(is_late).select("account"), ["account"]
        )
        states = late_accounts.join(states, "left_anti").unionByName(
            late_accounts.join(store.read(_STATES_TABLE), "left_semi")
        )
        periods = _convert_to_periods(states).unionByName(
            open_versions.filter(~is_late).drop("first_new_day")
        )
        version_numbers = explode(sequence(lit(1), "version_no")).alias("version_no")
        stale_keys = open_versions.filter(is_late).select("account", version_numbers)

    versions = truncate_lineage(_merge_unchanged_periods(periods))
    open_table.revise(versions.filter(col("valid_to").isNull()).drop("valid_to"))
    closed_table.revise(
        versions.filter(col("valid_to").isNotNull()).drop("last_day"),
        clearing=stale_keys,
    )
    store.commit()


def read_history(store: TableStore) -> DataFrame:
    """Return one row per version. ``valid_to`` is exclusive, and null for an account's current version."""
    open_table, closed_table = _get_version_tables(store)
    return closed_table.read().unionByName(
        open_table.read().drop("last_day"), allowMissingColumns=True
    )


def _get_version_tables(store: TableStore) -> tuple[VersionedTable, VersionedTable]:
    return VersionedTable(store, _OPEN_VERSIONS_TABLE, ["account"]), VersionedTable(
        store, _CLOSED_VERSIONS_TABLE, ["account", "version_no"]
    )


def _convert_to_periods(states: DataFrame) -> DataFrame:
    """Convert the latest record for each account and day to a one-day period with ``version_no`` 1."""
    day = col("snapshot_day")
    period_columns = {
        "version_no": lit(1),
        "valid_from": day,
        "last_day": day,
        "n_days": lit(1),
    }
    return (
        get_latest_records(states)
        .withColumns(period_columns)
        .drop("snapshot_day", "row_id")
    )


def _merge_unchanged_periods(periods: DataFrame) -> DataFrame:
    """Merge each account's consecutive periods with equal stage and debt, numbering from its first ``version_no``."""
    account_window = Window.partitionBy("account").orderBy("valid_from")
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct("stage", "debt")
    preceding_days = F.sum("n_days").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    version_starts = periods.withColumns(
        {
            "is_start": ~state.eqNullSafe(lag(state).over(account_window)),
            "days_left": F.sum("n_days").over(unbounded_window)
            - zeroifnull(preceding_days),
            "last_day": F.max("last_day").over(unbounded_window),
        }
    ).filter("is_start")
    return version_starts.select(
        "account",
        (
            first("version_no").over(account_window)
            + row_number().over(account_window)
            - 1
        ).alias("version_no"),
        "stage",
        "debt",
        "valid_from",
        lead("valid_from").over(account_window).alias("valid_to"),
        (col("days_left") - lead("days_left", 1, 0).over(account_window))
        .cast("int")
        .alias("n_days"),
        "last_day",
    )
