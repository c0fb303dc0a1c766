"""Portfolio eligibility filters and pricing shared by all campaign channels."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, struct

from dunlake.functions.accounts import clean_account, payment_reference
from dunlake.functions.money import (
    amount_due,
    discount_percent,
    has_discount,
    truncate_to_pesos,
)
from dunlake.functions.phones import is_phone
from dunlake.functions.text import is_blank, read_amount, read_date
from dunlake.operators.columns import require_columns, with_columns_no_pushdown
from dunlake.operators.contacts import (
    PhonePredicate,
    has_usable_phone,
    collect_smallest_values,
    unpivot_phones,
)
from dunlake.operators.ranking import first_row_per_key
from dunlake.rules import MAX_BALANCE, MIN_BALANCE, ORIGINS, STAGES, Discount, PhoneKind
from dunlake.schemas import PHONE_SLOTS

ELIGIBILITY_INPUT = (
    "row_id",
    "identificacion",
    "cuenta",
    "marca",
    "origen",
    "mod_init_cta",
    "descuento",
    "tipo_pago",
    "referencia",
)


@dataclass(frozen=True)
class DateFilters:
    """Optional campaign date filters: an exact due date and an exclusive cutoff for the assignment date."""

    due_on: date | None = None
    assigned_before: date | None = None

    @property
    def input_columns(self) -> tuple[str, ...]:
        """The portfolio columns required by the active filters."""
        filters = {
            "fecha_vencimiento": self.due_on,
            "fecha_asignacion": self.assigned_before,
        }
        return tuple(column for column, value in filters.items() if value)

    def narrow(self, portfolio: DataFrame) -> DataFrame:
        """Apply the active date filters. Rows with a missing date in a filtered column are excluded."""
        require_columns(portfolio, self.input_columns)
        if self.due_on is not None:
            portfolio = portfolio.filter(
                read_date(col("fecha_vencimiento")) == lit(self.due_on)
            )
        if self.assigned_before is not None:
            portfolio = portfolio.filter(
                read_date(col("fecha_asignacion")) < lit(self.assigned_before)
            )
        return portfolio


NO_DATE_FILTERS = DateFilters()


@dataclass(frozen=True)
class CampaignSpec:
    """Selection criteria for a campaign. The defaults include every row eligible for collection.

    The amount range is inclusive and applies to the balance before discount. ``phone_kind`` applies to voice
    channels only. ``due_on``, ``assigned_before`` and ``plan`` filter the audience when set. With
    ``own_line_only``, a mobile account is contacted only on its own line.
    """

    stages: Sequence[str] = STAGES
    origins: Sequence[str] = ORIGINS
    discount: Discount = Discount.ANY
    phone_kind: PhoneKind = PhoneKind.ANY
    min_amount: int = MIN_BALANCE
    max_amount: int = MAX_BALANCE
    due_on: date | None = None
    assigned_before: date | None = None
    plan: str | None = None
    own_line_only: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.stages, str) or isinstance(self.origins, str):
            raise TypeError("stages and origins are lists, even of one value")
        if self.discount not in list(Discount) or self.phone_kind not in list(
            PhoneKind
        ):
            raise ValueError(
                f"Unknown discount choice or phone kind: {self.discount!r}, {self.phone_kind!r}"
            )
        if self.min_amount >= self.max_amount:
            raise ValueError("min_amount must be below max_amount")

    @property
    def dates(self) -> DateFilters:
        """The date filters for this spec."""
        return DateFilters(self.due_on, self.assigned_before)

    @property
    def input_columns(self) -> tuple[str, ...]:
        """The portfolio columns required by this spec."""
        optional_filters = {"nombre_plan": self.plan, "linea_min": self.own_line_only}
        return (
            *ELIGIBILITY_INPUT,
            *self.dates.input_columns,
            *(name for name, value in optional_filters.items() if value),
        )

    def may_use(self, number: Column, kind: PhoneKind | None = None) -> Column:
        """Return whether a number on an eligible row may be contacted. ``kind`` overrides ``phone_kind``."""
        is_valid = is_phone(number, kind or self.phone_kind)
        if not self.own_line_only:
            return is_valid
        own_line = col("linea_min")
        return is_valid & (
            (col("origen") != "BSCS") | is_blank(own_line) | (number == own_line)
        )


DEFAULT_CAMPAIGN_SPEC = CampaignSpec()


def filter_eligible_rows(
    portfolio: DataFrame,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    reading: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that match ``spec``, are not fully paid, and have an account and a payment reference.

    Duplicates are kept. Applies :func:`add_pricing_columns` and overwrites ``referencia`` with the payment reference.
    ``reading`` lists additional columns required by the caller, so that all missing columns are reported at once.
    """
    require_columns(portfolio, (*spec.input_columns, *reading))
    reference = payment_reference(col("origen"), col("account"), col("referencia"))
    df = add_pricing_columns(spec.dates.narrow(portfolio)).withColumn(
        "referencia", reference
    )
    for condition in _build_filter_conditions(spec):
        df = df.filter(condition)
    return df


def add_pricing_columns(portfolio: DataFrame) -> DataFrame:
    """Add the normalized ``account``, the parsed ``balance``, and the whole-peso amounts before and after discount.

    ``amount_due`` is null when the discount cannot be parsed, to avoid quoting an incorrect amount.
    """
    df = with_columns_no_pushdown(portfolio, balance=read_amount(col("mod_init_cta")))
    return df.withColumn(
        "discount_pct", discount_percent(col("descuento"))
    ).withColumns(
        {
            "account": clean_account(col("cuenta")),
            "deuda_real": truncate_to_pesos(col("balance")),
            "amount_due": amount_due(col("balance"), col("discount_pct")),
        }
    )


def is_unpaid() -> Column:
    """Return a predicate matching portfolio rows with no payment or only a partial payment."""
    return is_blank(col("tipo_pago")) | (col("tipo_pago") == "Pago Parcial")


def build_balance_ordering(*tiebreakers: str) -> list[Column | str]:
    """Build the sort keys for deduplicating contacts: highest balance, then ``tiebreakers``, then input order."""
    return [desc_nulls_last("balance"), *tiebreakers, "row_id"]


def select_first_account_per_person(
    df: DataFrame, is_usable: PhonePredicate, n_phones: int
) -> DataFrame:
    """Return one row with a usable phone per person, ranked by lowest account number and then highest balance.

    ``phones`` holds the ``n_phones`` lowest distinct phone numbers across all the person's rows for that account.
    """
    person_key = "identificacion"
    df = df.filter(col(person_key) != "")
    top_ranked = first_row_per_key(
        df.filter(has_usable_phone(PHONE_SLOTS, is_usable)),
        [person_key],
        ["account", *build_balance_ordering()],
    )
    contacts = unpivot_phones(df, PHONE_SLOTS, is_usable)
    phones_by_person = collect_smallest_values(
        contacts, person_key, struct("account", "contact"), n_phones, "phones"
    )
    account_phones = F.filter(
        "phones", lambda entry: entry["account"] == col("account")
    )
    # Use a sort-merge join: both sides are already partitioned by person, and both grow with the portfolio.
    return top_ranked.join(phones_by_person.hint("merge"), person_key).withColumn(
        "phones", account_phones["contact"]
    )


def _build_filter_conditions(spec: CampaignSpec) -> list[Column]:
    conditions = [
        col("marca").isin(list(spec.stages))
        & col("origen").isin(list(spec.origins))
        & is_unpaid(),
        (col("account") != "") & (col("referencia") != ""),
        col("balance").between(spec.min_amount, spec.max_amount),
    ]
    if spec.discount != Discount.ANY:
        conditions.append(
            has_discount(col("descuento")) == (spec.discount == Discount.WITH)
        )
    if spec.plan is not None:
        conditions.append(col("nombre_plan") == spec.plan)
    return conditions
