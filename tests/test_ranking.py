"""Check global row numbers and exact medians against Python reference results."""

import random
import statistics

import numpy as np
from pyspark.sql.functions import col, desc, exp, randn, when

from spokewise.operators.ranking import exact_median, with_global_row_number
from spokewise.session import default_setting
from tests.builders import rows, table


def test_global_row_number_spans_partitions_with_skewed_sort_key(spark):
    df = spark.range(5_000).withColumn(
        "rank", when(col("id") % 3 == 0, col("id") % 50).otherwise(7)
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = with_global_row_number(df, [desc("rank"), col("id")])
        assert numbered_df.rdd.getNumPartitions() > 4
    expected = sorted(rows(df), key=lambda row: (-row[1], row[0]))
    assert rows(numbered_df) == [(pos, *row) for pos, row in enumerate(expected, 1)]


def test_exact_median_of_small_groups(spark, whole_and_split):
    rng = random.Random(5)
    groups = {
        size or None: [rng.choice([1.0, rng.random()]) for _ in range(size + 1)]
        for size in range(12)
    }
    records = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        table(spark, records, "key int, value double"), ["key"], "value"
    )
    assert rows(medians_df) == [
        (group, len(values), statistics.median(values))
        for group, values in groups.items()
    ]


def test_exact_median_of_group_too_large_for_one_task(spark):
    df = spark.range(0, 600_000, numPartitions=5).select(exp(randn(1)).alias("value"))
    assert rows(exact_median(df, [], "value")) == [
        (600_000, np.median(df.toArrow()["value"]))
    ]
