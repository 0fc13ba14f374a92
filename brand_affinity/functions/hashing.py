"""Reproducible starting values of the factor model.

Each value is (n + 0.5) / 2^32, where n is the unsigned integer of the first
eight hex digits of md5('<seed>|<side>|<id>|<f>'). The value depends only on
the seed, the side ('u' for devices, 'b' for brands), the id and the factor
index, so it does not change with partitioning, retries or the run, and it
lies strictly between 0 and 1 like the uniform start it replaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def _factor_sql(seed: int, side: str, id_sql: str, f: int) -> str:
    key = f"concat_ws('|', '{int(seed)}', '{side}', {id_sql}, '{int(f)}')"
    return f"((cast(conv(substring(md5({key}), 1, 8), 16, 10) AS double) + 0.5) / {_TWO_32!r})"


def held_out(seed: int, share: float) -> Column:
    """Whether a (userid, brand_cd) pair belongs to the share of ratings kept from training."""
    key = f"concat('{int(seed)}|h|', userid, '|', brand_cd)"
    return F.expr(f"(cast(conv(substring(md5({key}), 1, 8), 16, 10) AS double) + 0.5) / {_TWO_32!r} < {float(share)!r}")


def init_factor(seed: int, side: str, id_col: str, f: int) -> Column:
    """The starting value of factor `f` for the id in column `id_col`."""
    return F.expr(_factor_sql(seed, side, f"`{id_col}`", f))


def init_factor_array(seed: int, side: str, id_col: str, n_factors: int) -> Column:
    """All `n_factors` starting values for the id in column `id_col`, as an array."""
    parts = ", ".join(_factor_sql(seed, side, f"`{id_col}`", f) for f in range(n_factors))
    return F.expr(f"array({parts})")
