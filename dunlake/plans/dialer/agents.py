"""Process agent time clock records, which store a day's clock-ins and clock-outs as two comma-separated lists."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    split,
    substring,
    trim,
    when,
    zeroifnull,
)

from dunlake.functions.dates import interval_literal, period_number, period_start
from dunlake.functions.text import first_token, last_token, read_date
from dunlake.operators.columns import require_columns, with_columns_no_pushdown
from dunlake.plans.dialer.calls import deduplicate_calls
from dunlake.sources.delimited import get_source_layout
from dunlake.sources.exports import Destination, ExportResult, write_export

TIME_CLOCK_INPUT = ("fecha", "usuhoraentrada", "usuhorasalida")

_MINUTE = timedelta(minutes=1)
_HOUR = timedelta(hours=1)
_MINUTES_PER_DAY = 24 * 60


def clean_logins(logins: DataFrame) -> DataFrame:
    """Extract each row's date, first clock-in and last clock-out as unvalidated strings.

    Other columns pass through, except two path columns added by the time clock's export tool.
    """
    require_columns(logins, TIME_CLOCK_INPUT)
    return logins.drop("path", "outpath_file").withColumns(
        {
            "fecha": first_token(col("fecha"), " "),
            "usuhoraentrada": first_token(col("usuhoraentrada"), ","),
            "usuhorasalida": last_token(col("usuhorasalida"), ","),
        }
    )


def export_logins(logins: DataFrame, destination: Destination) -> ExportResult:
    """Export the result of :func:`clean_logins`."""
    cleaned_df = clean_logins(logins)
    return write_export(
        cleaned_df, destination, "LOGUEO_", get_source_layout(cleaned_df)
    )


def parse_sessions(logins: DataFrame) -> DataFrame:
    """Return one row per session, with ``start`` and ``end`` in minutes from the start of ``work_day``.

    Clock-ins and clock-outs are paired by position; pairs with unparseable or equal times are dropped. A clock-out
    earlier than its clock-in means the session runs past midnight. ``start`` is inclusive and ``end`` is exclusive.
    """
    days_df = with_columns_no_pushdown(logins, work_day=read_date(col("fecha"))).dropna(
        subset=["agent_id", "work_day"]
    )
    zipped_times = arrays_zip(
        split("usuhoraentrada", ",").alias("came"),
        split("usuhorasalida", ",").alias("went"),
    )
    pairs_df = days_df.select("agent_id", "work_day", inline(zipped_times))
    start, end = col("start"), col("end")
    parsed_df = with_columns_no_pushdown(
        pairs_df,
        start=_parse_minute_of_day(col("came")),
        end=_parse_minute_of_day(col("went")),
    )
    overnight_offset = when(end < start, _MINUTES_PER_DAY).otherwise(0)
    return parsed_df.filter(start != end).select(
        "agent_id", "work_day", start, (end + overnight_offset).alias("end")
    )


def compute_worked_time(logins: DataFrame) -> DataFrame:
    """Compute minutes worked per agent and day, merging overlapping, duplicate and adjacent sessions."""
    day_keys = ["agent_id", "work_day"]
    # Keeping the longest session per start minute bounds the window partition size, however many rows a day has.
    sessions_df = (
        parse_sessions(logins)
        .groupBy(*day_keys, "start")
        .agg(F.max("end").alias("end"))
    )
    preceding_window = (
        Window.partitionBy(*day_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = sessions_df.withColumn(
        "covered_to", coalesce(F.max("end").over(preceding_window), lit(-1))
    )
    midnight = col("work_day").cast("timestamp_ntz")
    return coverage_df.groupBy(*day_keys).agg(
        count_if(col("start") > col("covered_to")).cast("int").alias("n_stretches"),
        F.sum(greatest("end", "covered_to") - greatest("start", "covered_to"))
        .cast("int")
        .alias("worked_minutes"),
        (midnight + interval_literal(_MINUTE) * F.min("start")).alias("first_in"),
        (midnight + interval_literal(_MINUTE) * F.max("end")).alias("last_out"),
    )


def compute_hourly_staffing(logins: DataFrame, calls: DataFrame) -> DataFrame:
    """Count logged-in agents, calls routed to agents, and calls whose agent was not logged in, per clock hour.

    Each agent-hour is a bitmask with one bit per minute, so a call is checked against one row instead of all sessions.
    """
    agent_hour_keys = ["agent_id", "hour"]
    session_hours = explode(
        sequence(floor(col("start") / 60), floor((col("end") - 1) / 60))
    )
    minute_offsets = [
        col(bound) - col("hour_of_day") * 60 for bound in ("start", "end")
    ]
    minute_mask = _build_bit_mask(least(minute_offsets[1], lit(60))) - _build_bit_mask(
        greatest(minute_offsets[0], lit(0))
    )
    logged_in_df = (
        parse_sessions(logins)
        .withColumn("hour_of_day", session_hours)
        .withColumn("hour", period_number(col("work_day"), _HOUR) + col("hour_of_day"))
        .groupBy(*agent_hour_keys)
        .agg(bit_or(minute_mask).alias("minutes"))
    )

    call_minute = period_number(col("call_time"), _MINUTE)
    agent_calls_df = (
        deduplicate_calls(
            calls.filter(col("agent_id").isNotNull()), "agent_id", "call_time"
        )
        .groupBy(
            "agent_id",
            floor(call_minute / 60).alias("hour"),
            (call_minute % 60).alias("minute"),
        )
        .agg(count("*").alias("n_calls"))
    )
    is_logged_in = col("minutes").bitwiseAND(_build_bit_mask(col("minute"))) != 0
    call_counts_df = agent_calls_df.join(logged_in_df, agent_hour_keys, "left")
    call_counts_df = call_counts_df.select(
        "hour",
        "n_calls",
        when(is_logged_in, 0).otherwise(col("n_calls")).alias("n_off_clock"),
    )

    combined_df = logged_in_df.select("hour", lit(1).alias("n_agents")).unionByName(
        call_counts_df, allowMissingColumns=True
    )
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_agents", "n_calls", "n_off_clock")
    )
    return combined_df.groupBy(
        period_start(col("hour"), _HOUR).alias("hour_start")
    ).agg(*sum_exprs)


def _parse_minute_of_day(time_text: Column) -> Column:
    trimmed = trim(time_text)
    minutes = substring(trimmed, 1, 2).try_cast("int") * 60 + substring(
        trimmed, 4, 2
    ).try_cast("int")
    return when(trimmed.rlike(r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"), minutes)


def _build_bit_mask(bit_position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position.cast("int"))
