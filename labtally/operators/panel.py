"""Bitmask encoding for sets of antibiotic fields.

Bitmasks of fixed-width words can be built with Spark's fastest aggregation, have a constant
size regardless of the input row count, and are cheap to compare and group by.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import ANTIBIOTIC, ELEMENT
from labtally.operators.fields import id_array

# Use a whole number of bytes and avoid the sign bit.
WORD_BITS = 56


class Panel:
    """The antibiotic fields, sorted by ascending id.

    A subset is encoded as an ``array<bigint>`` bitmask with as many words as the panel needs.
    The field at position ``p`` maps to bit ``p % WORD_BITS`` of word ``p // WORD_BITS``.
    """

    def __init__(self, field_ids: Iterable[int]) -> None:
        self.ids = sorted(field_ids)
        offsets = range(0, max(len(self.ids), 1), WORD_BITS)
        self.words = [self.ids[offset : offset + WORD_BITS] for offset in offsets]

    def field_bits(self) -> list[Column]:
        """Return one column per word, holding the bit for the value row's field or 0."""
        word_cols = []
        for ids in self.words:
            cases = " ".join(
                f"WHEN {field_id:d}L THEN {1 << bit}L"
                for bit, field_id in enumerate(ids)
            )
            word_cols.append(
                F.expr(f"CASE {ELEMENT} {cases} ELSE 0L END" if ids else "0L")
            )
        return word_cols

    def contains(self, mask_col: str, position: Column | str = "position") -> Column:
        """Return whether the bitmask contains the field at ``position``."""
        pos = F.col(position) if isinstance(position, str) else position
        if len(self.words) == 1:
            return F.bit_get(F.col(mask_col)[0], pos) == 1
        return (
            F.bit_get(F.col(mask_col)[(pos / WORD_BITS).cast("int")], pos % WORD_BITS)
            == 1
        )

    def size(self, mask_col: Column | str) -> Column:
        """Return the number of fields in the bitmask."""
        return reduce(
            add, (F.bit_count(F.get(mask_col, i)) for i in range(len(self.words)))
        )

    def set_of(self, field_ids: Iterable[int]) -> Column:
        """Encode the given field ids as a literal bitmask."""
        selected_ids = set(field_ids)
        return id_array(
            sum(
                1 << bit
                for bit, field_id in enumerate(word)
                if field_id in selected_ids
            )
            for word in self.words
        )

    def intersection(self, mask_col: str, other_mask: Column) -> Column:
        """Return the bitwise AND of two bitmasks."""
        word_indices = range(len(self.words))
        return F.array(
            *(F.col(mask_col)[i].bitwiseAND(other_mask[i]) for i in word_indices)
        )

    def members(self, mask_col: str) -> Column:
        """Decode the bitmask into an ascending array of field ids."""
        return F.filter(
            id_array(self.ids), lambda _, position: self.contains(mask_col, position)
        )

    def each_field(
        self, df: DataFrame, position_col: str = "position", field_col: str = ANTIBIOTIC
    ) -> DataFrame:
        """Explode each row into one row per field in the panel."""
        return df.select(
            "*", F.posexplode(id_array(self.ids)).alias(position_col, field_col)
        )

    def each_member(
        self,
        df: DataFrame,
        mask_col: str,
        position_col: str = "position",
        field_col: str = ANTIBIOTIC,
    ) -> DataFrame:
        """Explode each row into one row per field in its ``mask_col`` bitmask."""
        return self.each_field(df, position_col, field_col).filter(
            self.contains(mask_col, position_col)
        )
