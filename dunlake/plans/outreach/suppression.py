"""Suppression (do-not-contact) list: phone numbers and email addresses that opted out or are undeliverable.

An opt-out applies until the contact opts back in. A contact is undeliverable after hard bounces on two distinct sends,
and a successful delivery clears any earlier bounces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, to_date, when

from dunlake.functions.dates import month_start
from dunlake.operators.ranking import first_row_per_key
from dunlake.operators.skew import LookupTable, repartition_by_key, detect_hot_keys
from dunlake.plans.outreach.attempts import REACHED_STATUSES, contact_key
from dunlake.sources.revisions import VersionedTable
from dunlake.sources.scratch import truncate_lineage
from dunlake.sources.store import TableStore

# Provider statuses for opt-out, opt-in and unknown recipient (hard bounce).
_OUT, _IN, _INVALID = "BAJA", "ALTA", "INVALIDO"

_SENDS_TABLE = "addressed_sends"
_RECEIPTS_TABLE = "telling_receipts"


def build_suppression_list(sends: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the suppression list directly from sends and receipts, for use when no stored list exists."""
    suppressed = _find_suppressed_contacts(_join_receipts_to_sends(sends, receipts))
    return _count_later_sends(suppressed.join(_normalise_sends(sends)).distinct())


def load_suppressions(store: TableStore, sends: DataFrame, receipts: DataFrame) -> None:
    """Ingest sends and receipts and re-evaluate the affected contacts. Loads are idempotent and order-independent."""
    valid_sends = _normalise_sends(sends)
    relevant_receipts = _filter_relevant_receipts(receipts)
    new_sends = store.append_unseen(
        _SENDS_TABLE, valid_sends, ["send_id"], month_start(to_date("sent_at"))
    ).rows
    new_receipts = store.append_unseen(
        _RECEIPTS_TABLE,
        relevant_receipts,
        relevant_receipts.columns,
        month_start(to_date("event_time")),
    ).rows
    sends_with_new_receipts = LookupTable(
        new_receipts.select("send_id").distinct(), ["send_id"]
    ).join(store.read(_SENDS_TABLE), "left_semi")
    affected_contacts = LookupTable(
        new_sends.unionByName(sends_with_new_receipts).select("contact").distinct(),
        ["contact"],
    )
    affected_sends = LookupTable(
        affected_contacts.join(store.read(_SENDS_TABLE), "left_semi"), ["send_id"]
    )
    suppressed = _find_suppressed_contacts(
        affected_sends.join(store.read(_RECEIPTS_TABLE)).drop("sent_at")
    )
    _suppressions_table(store).revise(
        _count_later_sends(suppressed.join(affected_sends.table)),
        clearing=affected_contacts.table,
    )
    store.commit()


def read_suppressions(store: TableStore) -> DataFrame:
    """Read each suppressed ``contact`` with its ``reason``, start time (``since``) and count of later sends."""
    return _suppressions_table(store).read()


def _suppressions_table(store: TableStore) -> VersionedTable:
    return VersionedTable(store, "suppressions", ["contact"])


def _normalise_sends(sends: DataFrame) -> DataFrame:
    return sends.select(
        "send_id", contact_key(col("dato_contacto")).alias("contact"), "sent_at"
    ).dropna()


def _filter_relevant_receipts(receipts: DataFrame) -> DataFrame:
    relevant_receipts = receipts.filter(
        col("status").isin(_OUT, _IN, _INVALID, *REACHED_STATUSES)
    )
    return relevant_receipts.select("send_id", "status", "event_time").dropna()


def _join_receipts_to_sends(sends: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the receipts relevant to suppression, each with the ``contact`` of its send.

    Sends are shuffled once for both deduplication and the join. IDs that are hot in either log use a lookup join
    instead, since a shuffle would put all their rows in one task.
    """
    is_hot = detect_hot_keys(
        sends.select("send_id").union(receipts.select("send_id")).dropna(), ["send_id"]
    )
    valid_sends = _normalise_sends(sends).drop("sent_at")
    relevant_receipts = _filter_relevant_receipts(receipts)
    hot_events = LookupTable(valid_sends.filter(is_hot).distinct(), ["send_id"]).join(
        relevant_receipts.filter(is_hot).distinct()
    )
    # Deduplicate by sorting: the merge join needs the sort anyway, while distinct() would also build hash tables.
    non_hot_sends = first_row_per_key(
        repartition_by_key(valid_sends.filter(~is_hot), "send_id"),
        ["send_id", "contact"],
        ["contact"],
    )
    return (
        relevant_receipts.filter(~is_hot)
        .join(non_hot_sends.hint("merge"), "send_id")
        .unionByName(hot_events)
    )


def _find_suppressed_contacts(events: DataFrame) -> LookupTable:
    """Return the suppressed contacts with ``reason`` and ``since``. Duplicate receipts do not affect the result."""

    def when_status(column: str, *statuses: str) -> Column:
        return when(col("status").isin(*statuses), col(column))

    events = truncate_lineage(events)
    is_suppression_event = col("status").isin(_OUT, _INVALID)
    contacts = events.groupBy("contact").agg(
        bool_or(is_suppression_event).alias("objected"),
        F.max(when_status("event_time", _IN)).alias("opted_in"),
        F.max(when_status("event_time", *REACHED_STATUSES)).alias("reached"),
    )
    suppression_events = LookupTable(contacts.filter("objected"), ["contact"]).join(
        events.filter(is_suppression_event)
    )
    cleared_at = when(col("status") == _OUT, col("opted_in")).otherwise(col("reached"))
    contact_state = (
        suppression_events.filter(
            cleared_at.isNull() | (cleared_at <= col("event_time"))
        )
        .groupBy("contact")
        .agg(
            F.min(when_status("event_time", _OUT)).alias("opted_out"),
            F.min(when_status("event_time", _INVALID)).alias("bounced"),
            (
                F.min(when_status("send_id", _INVALID))
                < F.max(when_status("send_id", _INVALID))
            ).alias("bounced_twice"),
        )
    )
    has_opted_out = col("opted_out").isNotNull()
    reason = when(has_opted_out, "opt_out").otherwise("undeliverable").alias("reason")
    since = coalesce("opted_out", "bounced").alias("since")
    return LookupTable(
        contact_state.filter(has_opted_out | col("bounced_twice")).select(
            "contact", reason, since
        ),
        ["contact"],
    )


def _count_later_sends(suppressed_contact_sends: DataFrame) -> DataFrame:
    return suppressed_contact_sends.groupBy("contact", "reason", "since").agg(
        count_if(col("sent_at") > col("since")).alias("n_sends_after")
    )
