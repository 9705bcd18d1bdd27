"""Mitigate data skew by detecting and salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.operators.lookups import SizedJoinSide, has_fixed_width, prepare_lookup
from labtally.session import get_shuffle_partitions

# A single task can sort a key with up to this many rows in a fraction of a second.
HOT_KEY_THRESHOLD = 20_000

# One bucket per bit of a 64-bit mask.
_NUM_SALT_BUCKETS = 64


class HotKeys:
    """The key values with more than ``threshold`` rows. Falsy when empty.

    Detection reads only the key and uses partial aggregation, so it is cheap relative to the
    downstream job. ``weight`` optionally names a column to sum instead of counting rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str | list[str],
        threshold: int = HOT_KEY_THRESHOLD,
        weight: str | None = None,
    ) -> None:
        self._key = [key] if isinstance(key, str) else key
        row_count = F.count("*") if weight is None else F.sum(weight)
        key_counts_df = (
            rows.dropna(subset=key).groupBy(key).agg(row_count.alias("key_rows"))
        )
        hot_df = key_counts_df.filter(F.col("key_rows") > threshold)
        self._hot = (
            prepare_lookup(hot_df)
            if has_fixed_width(hot_df)
            else SizedJoinSide(hot_df).rows
        )

    def __bool__(self) -> bool:
        return not self._hot.isEmpty()

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those with regular keys and those with hot keys."""
        return (
            rows.join(self._hot, self._key, "left_anti"),
            rows.join(self._hot, self._key, "left_semi"),
        )

    def without_repeats(self, rows: DataFrame) -> DataFrame:
        """Deduplicate only the rows with hot keys, before they are shuffled to a single task."""
        if not self:
            return rows
        regular_df, hot_df = self.split(rows)
        return regular_df.union(hot_df.distinct()).select(rows.columns)

    def salted_join(
        self, skewed_df: DataFrame, other_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join on the key, salting hot keys to spread them across tasks.

        Adaptive query execution (AQE) detects skew by input size. Salting also helps when a key
        has few input rows but many matches.
        """
        if not self:
            return skewed_df.join(other_df, self._key, how)
        num_salts = F.least(
            F.coalesce("key_rows", F.lit(1)), F.lit(get_shuffle_partitions(skewed_df))
        )
        # The partition id separates exact duplicates and, unlike a random salt, is stable on retry.
        row_salt = F.pmod(
            F.xxhash64(*skewed_df.columns, F.spark_partition_id()), num_salts
        )
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        left_df, right_df = (
            df.join(self._hot, self._key, "left")
            .withColumn("salt", salt)
            .drop("key_rows")
            for df, salt in ((skewed_df, row_salt), (other_df, all_salts))
        )
        return left_df.join(right_df, [*self._key, "salt"], how).drop("salt")


def even_join(
    rows: DataFrame, other_df: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys in ``rows`` and run an inner or left join with those keys salted."""
    return HotKeys(rows, key).salted_join(rows, other_df, how)


def broadcast_or_salted_join(
    rows: DataFrame, right_side: SizedJoinSide, key: list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, broadcasting the right side if small and salting otherwise."""
    if right_side.is_small:
        return rows.join(right_side.rows, key, how)
    return even_join(rows, right_side.rows, key, how)


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    A window would put each group in one task. So would a plain join to the aggregates, because
    AQE does not split a skewed join whose other side is already partitioned. Instead, rows are
    salted by a content hash, and a group's aggregates are replicated to each salt it uses. Rows
    should be distinct; those with a null in the key are dropped.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.hash(*rows.columns), F.lit(_NUM_SALT_BUCKETS))
    )
    aggregates_df = (
        salted_df.groupBy(*key)
        .agg(
            F.expr("bit_or(shiftleft(1L, salt))").alias("salts"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
        )
        .filter(F.bit_get("salts", "salt") == 1)
    )
    return salted_df.join(aggregates_df, [*key, "salt"]).drop("salt", "salts")
