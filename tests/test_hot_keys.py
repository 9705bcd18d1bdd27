"""Tests that skewed keys are spread across partitions without changing the results."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labtally.operators.hot_keys import HotKeys, with_group_aggregates
from labtally.operators.sequences import SequenceSpec, assign_range_slices


def test_group_aggregates_are_correct_with_hot_key_spread_across_partitions(
    spark, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(4000).selectExpr("if(id % 4 = 0, id, -1) AS key", "id")
    actual = with_group_aggregates(df, ["key"], size=F.count("*")).withColumn(
        "task", F.spark_partition_id()
    )
    rows = actual.collect()
    assert {row.id: row.size for row in rows} == {
        n: 3000 if n % 4 else 1 for n in range(4000)
    }
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_with_previous_spans_range_slices_of_hot_key(spark):
    df = spark.range(600).selectExpr(
        "if(id % 6 = 0, id, -1) AS key", "id", "id * 2 AS twice"
    )
    slice_sizes = assign_range_slices(df, ["key", "id"]).groupBy("slice").count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 150
    actual = SequenceSpec(["key"], ["id"], ["twice"]).with_previous(
        df, HotKeys(df, "key", 1)
    )
    hot_key_ids = [n for n in range(600) if n % 6]
    expected = dict.fromkeys(range(600)) | {
        b: (a, 2 * a) for a, b in itertools.pairwise(hot_key_ids)
    }
    assert dict(actual.select("id", "previous").collect()) == expected
