"""Job parameters.

Every stage of the brand preference job is a function of DataFrames plus the
settings below. `JobParams.default()` holds the settings the packaged jobs use
when a caller passes none: a window over the whole September to December 2026
view log, brand and device thresholds sized for sample extracts of that log,
and the production model shape (20 factors, 30 epochs, lists of 10).
Production runs over a full log pass their own values, such as a brand
threshold of 5000 events and a device threshold of 5.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Top-level deal categories of infant and toddler goods in the shop's catalog.
# A brand with a deal in any of them is a restricted brand.
TODDLER_CATEGORIES: tuple[str, ...] = (
    "5230118",
    "5230124",
    "5230131",
    "5230147",
    "5230152",
    "5230166",
    "5230173",
)

# Multiplier per day of age used by the optional recency decay.
RECENCY_BASE = 0.96


@dataclass(frozen=True)
class JobParams:
    """Settings of one run of the job.

    target_date: last day of the window, ``yyyy-MM-dd``.
    days: the window holds ``days + 1`` filing days ending on target_date.
    min_brand_events: a brand needs at least this many member events.
    min_user_events: a device needs at least this many branded events.
    restricted_codes: deal categories whose brands are restricted.
    k: length of each published list before suppression.
    n_factors, n_epochs, reg, seed: the factor model.
    recency_base: per-day decay, used only when decay is switched on.
    max_broadcast_rows: largest row count a size-checked broadcast accepts.
    """

    target_date: str = "2026-12-31"
    days: int = 121
    min_brand_events: int = 20
    min_user_events: int = 5
    restricted_codes: tuple[str, ...] = field(default=TODDLER_CATEGORIES)
    k: int = 10
    n_factors: int = 20
    n_epochs: int = 30
    reg: float = 0.06
    seed: int = 42
    recency_base: float = RECENCY_BASE
    max_broadcast_rows: int = 2_000_000

    @classmethod
    def default(cls) -> "JobParams":
        return cls()

    def with_(self, **changes) -> "JobParams":
        return replace(self, **changes)
