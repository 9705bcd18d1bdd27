"""Set containment join backed by an inverted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.operators.lookups import ID_BYTES, broadcast_or_materialize


class InvertedIndex:
    """Index over sets of ids, built from ``size`` distinct (scope, set, member) rows.

    It stores those rows and the length of each member's posting list, so it grows linearly
    regardless of set size. A lookup reads only the posting list of its rarest member. Each
    candidate then takes one hash probe per remaining member, rarest first, to prune early.
    """

    def __init__(self, links_df: DataFrame, size: int) -> None:
        self._scope, self._set, self._member = links_df.columns
        lengths_df = links_df.groupBy(self._scope, self._member).count()
        self.links, self._lengths = (
            broadcast_or_materialize(df, size * 3 * ID_BYTES)
            for df in (links_df, lengths_df)
        )

    def candidates(self, df: DataFrame, member_cols: Sequence[str]) -> DataFrame:
        """Join each row to the sets in its scope containing its rarest member, ``by_rarity[0]``."""
        with_counts_df, entries = df, []
        for name in member_cols:
            count_col = f"{name}_holders"
            join_key = [self._scope, name]
            with_counts_df = with_counts_df.join(
                self._lengths.toDF(*join_key, count_col), join_key
            )
            entries.append(
                F.struct(F.col(count_col).alias("holders"), F.col(name).alias("member"))
            )
        by_rarity = F.sort_array(F.array(*entries))["member"]
        ranked_df = with_counts_df.select(*df.columns, by_rarity.alias("by_rarity"))
        return self._asking_for(ranked_df, 0).join(
            self.links, [self._scope, self._member]
        )

    def containing(self, df: DataFrame, member_cols: Sequence[str]) -> DataFrame:
        """Join each row to the sets in its scope containing all the ids in ``member_cols``."""
        matched_df = self.candidates(df, member_cols)
        for rank in range(1, len(member_cols)):
            matched_df = self._asking_for(matched_df, rank).join(
                self.links, self.links.columns, "left_semi"
            )
        return matched_df.select(*df.columns, self._set)

    def _asking_for(self, df: DataFrame, rank: int) -> DataFrame:
        return df.withColumn(self._member, F.col("by_rarity")[rank])
