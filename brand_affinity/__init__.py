"""Brand affinity on Spark.

Turns product-view logs into ranked brand recommendations per member device:
select member activity in a date window, prune rare devices and brands, turn
dwell time into preference shares, fit a non-negative matrix factorization,
and publish each device's top brands with restricted categories held back
from devices that have shown no interest in them.
"""

from brand_affinity.config import JobParams, TODDLER_CATEGORIES

__all__ = ["JobParams", "TODDLER_CATEGORIES"]
