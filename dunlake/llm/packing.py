"""Pack input columns into one struct to avoid name collisions with an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

_ROW = "row"


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into one struct and add the operator's working columns."""
    return df.select(
        struct("*").alias(_ROW),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the packed columns, followed by ``result_cols``, which replace any of the same name."""
    input_cols = [
        name
        for name in df.schema[_ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col(_ROW)[name].alias(name) for name in input_cols), *result_cols
    )
