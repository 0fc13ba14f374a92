"""Column expressions for ids, dwell and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def id_text(df: DataFrame, name: str) -> Column:
    """An id column as plain decimal text.

    Integers become their decimal digits ('1000544704'). Whole-valued floats
    and decimals lose their fraction ('4101158', never '4101158.0'), so ids
    read from a loosely typed source still match. Text passes unchanged.
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        whole = F.when(col == F.floor(col), F.floor(col).cast("decimal(38,0)").cast("string"))
        return whole.otherwise(col.cast("string"))
    return col.cast("string")


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN turned into null; nulls stay null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def dwell(col: Column | str = "staytime") -> Column:
    """Dwell time as a double without NaN."""
    return nan_to_null(col)


def sum_or_zero(col: Column | str) -> Column:
    """Sum that skips nulls and gives 0.0 when nothing is left."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(col), F.lit(0.0))


def round_score(col: Column | str, digits: int = 3) -> Column:
    """Round to `digits` places, halves to even: rint(x * 10^d) / 10^d."""
    col = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def score_text(col: Column | str, digits: int = 3) -> Column:
    """A score rounded to `digits` places written as its shortest decimal.

    '0.5', '0.25', '1.0', '0.0': trailing zeros go, one fractional digit stays.
    The value is written through a decimal of `digits` places, so no
    exponent notation appears for large or small values.
    """
    if digits < 1:
        raise ValueError("digits must be >= 1")
    col = F.col(col) if isinstance(col, str) else col
    fixed = col.cast(f"decimal(38,{digits})").cast("string")
    stripped = F.regexp_replace(fixed, "0+$", "")
    return F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)


def score_list_text(col: Column | str, digits: int = 3) -> Column:
    """Join an array of rounded scores as shortest decimals separated by ','."""
    col = F.col(col) if isinstance(col, str) else col
    return F.array_join(F.transform(col, lambda x: score_text(x, digits)), ",")
