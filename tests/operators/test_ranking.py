"""Tests for latest records, medians and row numbers per key."""

import random
from statistics import median_low

from pyspark.sql import functions as F

from fleetwake.operators.median import lower_median
from fleetwake.operators.ranking import top_n, with_row_number
from fleetwake.operators.winners import latest_per_key
from tests.comparing import assert_same_rows, collect_rows


def test_selects_latest_row_and_breaks_ties_by_earliest_arrival(spark):
    rows = [
        ("a", 5, 3, "late twin"),
        ("a", 5, 2, "winner"),
        ("a", 4, 1, "older"),
        ("A", 1, 9, "another key"),
    ]
    df = spark.createDataFrame(
        rows, "key string, time bigint, arrival int, note string"
    )
    latest_df = latest_per_key(
        df.withColumn("time", F.timestamp_micros("time")), ["key"], "time", ["arrival"]
    )
    assert_same_rows(collect_rows(latest_df), [rows[1], rows[3]])


def test_lower_median_is_exact_across_buckets_and_signs(spark):
    rng = random.Random(31)
    values_by_key = {
        "wide": [rng.randint(-500, 500) for _ in range(400)],
        "even": [1, 2],
        "one": [-7],
        "flat": [3] * 50,
    }
    df = spark.createDataFrame(
        [(key, n) for key in values_by_key for n in values_by_key[key]],
        "key string, value bigint",
    )
    medians_df = lower_median(
        df.groupBy("key", "value").count(),
        ["key"],
        "value",
        "count",
        "median",
        bucket_bits=3,
    )
    assert_same_rows(
        collect_rows(medians_df),
        [(key, median_low(values)) for key, values in values_by_key.items()],
    )


def test_row_number_handles_range_partitions_ties_and_null_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(32)
    values_by_key = {
        key: rng.choices([*range(99), *[50] * 99], k=size)
        for key, size in {"a": 600, None: 90}.items()
    }
    df = session.createDataFrame(
        [(key, n) for key in values_by_key for n in values_by_key[key]],
        "key string, value int",
    )
    expected = [
        (key, n, row_number)
        for key in values_by_key
        for row_number, n in enumerate(sorted(values_by_key[key]), start=1)
    ]
    assert_same_rows(
        collect_rows(with_row_number(df, ["key"], ["value"], "position")), expected
    )


def test_top_n_returns_ranked_rows(spark):
    assert_same_rows(
        collect_rows(top_n(spark.range(1000), [F.desc("id")], 3, "rank")),
        [(999, 1), (998, 2), (997, 3)],
    )
