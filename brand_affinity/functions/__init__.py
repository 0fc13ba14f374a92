"""Column expressions shared by the operators: id text, dwell cleaning, dates,
rounding, score text and reproducible starting factors."""

from brand_affinity.functions.columns import (
    dwell,
    id_text,
    nan_to_null,
    round_score,
    score_list_text,
    score_text,
    sum_or_zero,
)
from brand_affinity.functions.dates import age_days, utc_date, window_bounds
from brand_affinity.functions.hashing import init_factor, init_factor_array

__all__ = [
    "age_days",
    "dwell",
    "id_text",
    "init_factor",
    "init_factor_array",
    "nan_to_null",
    "round_score",
    "score_list_text",
    "score_text",
    "sum_or_zero",
    "utc_date",
    "window_bounds",
]
