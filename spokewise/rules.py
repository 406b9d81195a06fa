"""Fleet business rules: default values for the thresholds that the analyses take as arguments."""

import math
from datetime import timedelta

# Range of a full battery, and the fraction of it below which a bike needs charging.
FULL_RANGE_M = 45_000
LOW_RANGE_SHARE = 0.05
# Minimum range increase that counts as a charge or a battery swap.
MIN_CHARGE_M = 4_500
# Time without a report before a bike counts as a ghost bike, and the lookback window for station churn.
GHOST_THRESHOLD = timedelta(hours=6)
CHURN_LOOKBACK = timedelta(hours=24)
# Resolution of the H3 demand map, number of entries in the dashboard's rankings, and the polling interval.
H3_RESOLUTION = 9
TOP_K = 15
POLL_INTERVAL = timedelta(minutes=2)


def low_range_limit(
    full_range_m: float = FULL_RANGE_M, share: float = LOW_RANGE_SHARE
) -> int:
    """Return the exclusive low-range threshold, rounded up to whole metres for Parquet predicate pushdown."""
    return math.ceil(full_range_m * share)


LOW_RANGE_M = low_range_limit()
