"""Stage and segment classification for creditor files, whose columns are identified only by position."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from dunlake.functions.text import lookup_label, read_integer
from dunlake.rules import WRITTEN_OFF
from dunlake.schemas import RawColumns

# Stage labels by product line for accounts about to churn, and for accounts one stage earlier.
_POTENTIAL = {"BSCS": "Potencial", "RR": "Churn", "SGA": "Churn", "ASCARD": "Provision"}
_PRE_POTENTIAL = {
    "BSCS": "Prepotencial",
    "RR": "Prechurn",
    "SGA": "Prechurn",
    "ASCARD": "Preprovision",
}

# For history reports: campaigns whose mobile accounts are reported separately, and customer types for individuals.
_SPECIAL_CAMPAIGNS = (
    "PrePotencial Convergente Masivo_2",
    "PrePotencial Convergente Pyme_2",
)
_PRIVATE_TYPES = ("81", "84", "87")


def assignment_stage() -> Column:
    """Derive the stage from the first matching flag: potential, pre-potential, written off, due for write-off.

    Falls back to the debt age if no flag matches.
    """
    unflagged = (
        (col(RawColumns.POTENTIAL) == "N")
        & (col(RawColumns.PRE_POTENTIAL) == "N")
        & (col(RawColumns.WRITTEN_OFF) == "N")
    )
    return coalesce(
        when(
            col(RawColumns.POTENTIAL) == "Y",
            lookup_label(col(RawColumns.ORIGIN), _POTENTIAL),
        ),
        when(
            col(RawColumns.PRE_POTENTIAL) == "Y",
            lookup_label(col(RawColumns.ORIGIN), _PRE_POTENTIAL),
        ),
        when(col(RawColumns.WRITTEN_OFF) == "Y", WRITTEN_OFF),
        when(
            unflagged & (col(RawColumns.DUE_FOR_WRITE_OFF) == "Y"),
            "Potencial a Castigar",
        ),
        col(RawColumns.DEBT_AGE),
    )


def history_stage(stage: Column) -> Column:
    """Map an assignment stage to its history label, merging debt ages 120 to 180 and separating special campaigns."""
    is_special = (col(RawColumns.ORIGIN) == "BSCS") & col(RawColumns.CAMPAIGN).isin(
        *_SPECIAL_CAMPAIGNS
    )
    return (
        when(stage.isin("120", "150", "180"), "120 - 180")
        .when((stage == "Prepotencial") & is_special, "Prepotencial Especial")
        .otherwise(stage)
    )


def assignment_segment(customer_type: Column) -> Column:
    """Return the segment for the daily base, where even-numbered customer types are individuals."""
    return _segment(read_integer(customer_type) % 2 == 0)


def history_segment(customer_type: Column) -> Column:
    """Return the segment for history reports, which identify individuals by a fixed list of customer types."""
    return _segment(customer_type.isin(*_PRIVATE_TYPES))


def _segment(is_individual: Column) -> Column:
    return when(is_individual, "Personas").otherwise("Negocios")
