"""Multiple testing correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.operators.lookups import prepare_lookup
from labtally.sources.storage import materialize

# Bucketing rounds p-values up by at most one percent, with a lower bound of exp(-700).
_BANDS_PER_UNIT = 100
_MAX_BAND = 700 * _BANDS_PER_UNIT


def with_adjusted_p(tests_df: DataFrame, neg_log_p: Column) -> DataFrame:
    """Add ``p_value``, which is ``exp(-neg_log_p)``, and its Benjamini-Hochberg ``adjusted_p``.

    ``adjusted_p`` is the lowest false discovery rate at which a test is significant. Ranking uses
    a bounded number of p-value buckets, which avoids a global sort of the tests.
    """
    bucket = F.least(
        F.floor(F.greatest(neg_log_p, F.lit(0.0)) * _BANDS_PER_UNIT), F.lit(_MAX_BAND)
    )
    bucketed_df = materialize(tests_df.withColumn("band", bucket), "tests")
    num_tests = F.sum("count").over(Window.partitionBy())
    rank = F.sum("count").over(Window.orderBy(F.desc("band")))
    p_values_df = (
        bucketed_df.groupBy("band")
        .count()
        .withColumn("p_value", F.exp(-F.col("band") / _BANDS_PER_UNIT))
        .withColumn("scaled", F.col("p_value") * num_tests / rank)
        .select(
            "band",
            "p_value",
            F.min("scaled").over(Window.orderBy("band")).alias("adjusted_p"),
        )
    )
    return bucketed_df.join(prepare_lookup(p_values_df), "band").drop("band")
