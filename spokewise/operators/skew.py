"""Mitigate data skew from hot keys, such as a bike that reports excessively or the workshop's station.

Aggregations need no special handling, since Spark partially aggregates before the shuffle. Windows and exact
medians use :func:`find_hot_keys` to pick the keys to process separately, and joins use :func:`skew_join`.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, floor, lit, max_by, rand, xxhash64

from spokewise.functions.expressions import count_at_or_below

_log = logging.getLogger(__name__)

# Row count threshold at or below which a key is not worth splitting.
MIN_ROWS_SETTING = "spark.spokewise.hotKey.minRows"
DEFAULT_MIN_ROWS = 100_000
_HOT_KEYS_PER_PARTITION = 4
_CUTS_PER_PARTITION = 16
# Expected sample size for the smallest possible hot key, which estimates its row count to about 3%.
_SAMPLE_SIZE = 1_000


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching hot-key rows, and sorted range boundaries (``cuts``) that split them into smaller buckets."""

    is_hot: Column
    cuts: np.ndarray

    def slice_of(self, value: Column) -> Column:
        """Return the bucket index of ``value``: the number of boundaries at or below it."""
        return count_at_or_below(self.cuts, value)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], cut_along: Column | int = 0
) -> HotKeys | None:
    """Detect hot keys and sample range boundaries from the numeric ``cut_along``; return None if no key is hot.

    A key is hot if it exceeds a quarter of an average shuffle partition. There are therefore only a few
    keys and boundaries per partition, so both lists stay small regardless of data volume. Boundaries
    come from randomly sampled rows, so they follow the data distribution.

    Runs one job on a sample of the required columns. Keys are identified by hash, which handles
    null and composite keys. Misclassifying a key in either direction does not affect results.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_keys = _HOT_KEYS_PER_PARTITION * num_partitions
    num_buckets = _CUTS_PER_PARTITION * num_partitions
    fraction = _SAMPLE_SIZE / max(min_rows, _SAMPLE_SIZE)
    key_hash = xxhash64(*keys)

    # Count each sampled row under its key and also assign it to a random bucket; each bucket yields one boundary.
    sample_stats = (
        df.select(*keys, lit(cut_along).alias("_value"))
        .sample(fraction, seed=0)
        .select(
            key_hash.alias("key"),
            (rand(seed=-1) * num_buckets).alias("ticket"),
            "_value",
        )
        .withColumn("lot", floor("ticket"))
        .groupingSets([["key"], ["lot"]], "key", "lot")
        .agg(count("*").alias("size"), max_by("_value", "ticket").alias("drawn"))
    )
    is_bucket = col("key").isNull()
    candidates = sample_stats.filter(is_bucket | (col("size") > min_rows * fraction))
    collected = (
        candidates.orderBy(is_bucket.desc(), desc("size"))
        .limit(num_buckets + max_keys)
        .collect()
    )
    buckets = [row for row in collected if row.key is None]
    total_sampled = sum(bucket.size for bucket in buckets)
    hot_hashes = [
        row.key
        for row in collected
        if row.key is not None and row.size * max_keys > total_sampled
    ]
    if not hot_hashes:
        return None
    _log.info("splitting %d hot values of %s", len(hot_hashes), ", ".join(keys))
    return HotKeys(
        key_hash.isin(hot_hashes), np.unique([bucket.drawn for bucket in buckets])
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the skewed keys of ``left``.

    AQE only splits a join that reads both sides directly from a shuffle and whose partitioning no
    downstream operator relies on; an input just grouped by the same keys prevents that. Adding
    the key hash to the join keys forces a dedicated shuffle.
    """
    key_hash = xxhash64(*keys)
    joined = left.withColumn("_hash", key_hash).join(
        right.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")
