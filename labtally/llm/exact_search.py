"""Exact top-k maximum inner product search for a batch of queries.

Vectors are partitioned into shards (the ``shelf`` column) and queries into blocks, both of bounded
size. Each (shard, block) tile is scanned as described in :mod:`labtally.llm.vertical_scan` and
emits only its top-k matches per query.

The same bound also prunes across tasks. The vectors with the largest norms are searched first,
giving each query a score threshold (the ``floor`` column). An inner product is at most the product
of the two norms, so a query is then sent only to shards whose norms are large enough to reach its
threshold, and prunes with that threshold from the start of each scan. Rows with similar norms are
distributed by id, so a heavily duplicated vector does not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.arrays import lengths_to_offsets
from labtally.llm.corpus import materialize_step
from labtally.llm.tasks import ship_code
from labtally.llm.vertical_scan import MAX_MASS, SLACK, VerticalIndex
from labtally.operators.ranking import top_n_per_group
from labtally.session import run_concurrently

# Target number of components per vector shard and per query block.
SHELF_COMPONENTS = 2**21
BLOCK_COMPONENTS = 2**20

# The first pass searches about 1 / _LEAD_SHARE of the vectors.
_LEAD_SHARE = 16

# Norms are bucketed into this many bands per doubling. Larger norms are clamped to the top band.
_BANDS_PER_OCTAVE = 8
_TOP_BAND = _BANDS_PER_OCTAVE * (MAX_MASS.bit_length() // 2 + 1)

_MAX_TASKS = 2**16
_TILE_KEY = ("shelf", "block")


def top_k_inner_products(
    vectors: DataFrame, queries: DataFrame, count: int = 5, scale: int = 256
) -> DataFrame:
    """Return the exact top ``count`` vectors by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantized to the
    integer ``floor(scale * x)``, so scores and ties are free of floating-point error. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a
    query never matches its own id. If there are at most ``count`` candidates, all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Zero and
    empty vectors are kept, and shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. A positive scale is rejected only if the largest
    query norm and the largest vector norm could produce a score that exceeds 62 bits.
    """
    search = ExactSearch(vectors, queries, count, scale)
    matches = search.first_finds.union(search.scan(*search.remaining_tiles()))
    return _best(matches, count).select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


class ExactSearch:
    """A two-pass search. The constructor scans the highest-norm vectors to get ``first_finds``."""

    def __init__(
        self, vectors: DataFrame, queries: DataFrame, count: int, scale: int
    ) -> None:
        if count < 1 or scale < 1:
            raise ValueError("count and scale must be positive")
        self._spark = vectors.sparkSession
        self._count = count
        self._scale = scale
        ship_code(self._spark)
        vector_set, query_set = run_concurrently(
            self._spark,
            lambda: _Vectors.of(vectors, scale),
            lambda: _Vectors.of(queries, scale),
        )
        if max(vector_set.longest, 1) * max(query_set.longest, 1) >= MAX_MASS:
            raise ValueError(
                f"at a scale of {scale}, the scores might not fit into 64 bits"
            )
        self._width = max(vector_set.width, query_set.width)
        self._queries = query_set.rows

        by_norm = _RankLayout(
            vector_set.rows.withColumn("rung", _TOP_BAND - _norm_band(F.col("length")))
        )
        in_first_pass = by_norm.position() <= by_norm.size // _LEAD_SHARE + count
        self._others = by_norm.rows.filter(~in_first_pass)
        initial_queries = self._queries.withColumn("floor", F.lit(-MAX_MASS))
        top_k = _best(
            self.scan(
                *self._tiles(by_norm.rows.filter(in_first_pass), initial_queries)
            ),
            count,
        )
        self._leaders, _ = materialize_step(top_k, "finds")
        self.first_finds = self._leaders.select("query_id", "vec_id", "score")

    def remaining_tiles(self) -> tuple[DataFrame, DataFrame]:
        """Tile the remaining vectors and the queries, pruning by the first-pass thresholds."""
        kth_matches = self._leaders.filter(F.col("place") == self._count)
        kth_scores = kth_matches.select(F.col("query_id").alias("id"), "score")
        threshold = F.coalesce("score", F.lit(-MAX_MASS))
        queries = self._queries.join(kth_scores, "id", "left").withColumn(
            "floor", threshold
        )
        return self._tiles(self._others, queries)

    def scan(self, tiled_vectors: DataFrame, tiled_queries: DataFrame) -> DataFrame:
        """Return each query's top matches per tile that score at or above its threshold."""
        width = self._width
        scale = self._scale
        count = self._count

        def scan_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            matches = [np.zeros(0, np.int64)] * 3
            if len(shard) and len(block):
                index = VerticalIndex(*_quantize_vectors(shard, width, scale))
                thresholds = block["floor"].to_numpy()
                matches = index.search(
                    *_quantize_vectors(block, width, scale), count, thresholds
                )
            return pa.table(list(matches), ["query_id", "vec_id", "score"])

        tiles = tiled_vectors.groupBy(*_TILE_KEY).cogroup(
            tiled_queries.groupBy(*_TILE_KEY)
        )
        return tiles.applyInArrow(
            scan_tile, "query_id bigint, vec_id bigint, score bigint"
        )

    def _tiles(
        self, vectors: DataFrame, queries: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate vectors and queries to the tiles where they could produce a match.

        A query's ``rung`` is the band of the smallest vector norm that could reach its threshold.
        """
        queries = queries.withColumn(
            "rung", _norm_band(F.try_divide("floor", "length"))
        )
        vec_layout, query_layout = run_concurrently(
            self._spark, lambda: _RankLayout(vectors), lambda: _RankLayout(queries)
        )
        n_blocks = query_layout.size * self._width // BLOCK_COMPONENTS + 1
        n_cores = self._spark.sparkContext.defaultParallelism
        n_shards = max(
            vec_layout.size * self._width // SHELF_COMPONENTS + 1, n_cores // n_blocks
        )
        tiled_vectors = vec_layout.rows.select(
            "id",
            "vector",
            vec_layout.part(n_shards).alias("shelf"),
            query_layout.met(n_blocks).alias("block"),
        )
        tiled_queries = query_layout.rows.select(
            *("id", "vector", "floor"),
            vec_layout.met(n_shards).alias("shelf"),
            query_layout.part(n_blocks).alias("block"),
        )
        # Tiles are small but CPU-heavy, so fix the partition count to stop AQE coalescing by size.
        n_tasks = min(2 * n_shards * n_blocks, _MAX_TASKS)
        return tiled_vectors.repartition(
            n_tasks, *_TILE_KEY
        ), tiled_queries.repartition(n_tasks, *_TILE_KEY)


@dataclass(frozen=True)
class _Vectors:
    """Valid, deduplicated vectors with at most ``width`` dimensions.

    ``rows`` has the columns ``id``, ``vector`` and ``length`` (the scaled norm).
    """

    rows: DataFrame
    width: int
    longest: float

    @classmethod
    def of(cls, df: DataFrame, scale: int) -> _Vectors:
        rows = df.select(F.col("vec_id").cast("bigint"), "embedding").toDF(
            "id", "vector"
        )

        def add_square(acc: Column, x: Column) -> Column:
            # Spark orders NaN above infinity, so any null or non-finite component nulls the sum.
            return acc + F.when(
                F.abs(x) < math.inf, F.floor(x.cast("double") * scale) ** 2
            )

        norm = F.sqrt(F.aggregate("vector", F.lit(0.0), add_square)) * SLACK
        with_norms, _ = materialize_step(
            rows.dropna().withColumn("length", norm), "vectors"
        )
        rows = with_norms.dropna()
        n_rows, n_ids, width, max_norm = rows.agg(
            F.count("*"),
            F.count_distinct("id"),
            F.max(F.size("vector")),
            F.max("length"),
        ).first()
        if n_rows > n_ids:
            max_row = F.max(F.struct("vector", "length")).alias("row")
            rows, _ = materialize_step(
                rows.groupBy("id").agg(max_row).select("id", "row.*"), "vectors"
            )
        return cls(rows, width or 0, max_norm or 0.0)


class _RankLayout:
    """An approximate ranking of rows by ``rung``, then by hashed id, that needs no sort.

    Vectors and queries each have a layout. A vector and a query must be compared if their ``rung``
    values sum to at most the top band. The driver holds only the row count per ``rung``.
    """

    def __init__(self, rows: DataFrame) -> None:
        counts = dict(rows.groupBy("rung").count().collect())
        offsets = lengths_to_offsets(
            np.array([counts.get(band, 0) for band in range(_TOP_BAND + 1)])
        )
        self.rows, self.size = rows, int(offsets[-1])
        self._below = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")

    def position(self) -> Column:
        """Return each row's approximate 0-based rank."""
        start = self._below[F.col("rung")]
        end = self._below[F.col("rung") + 1]
        return start + F.pmod(
            F.xxhash64("id", F.lit(self.size)), F.greatest(end - start, F.lit(1))
        )

    def part(self, n_partitions: int) -> Column:
        """Assign each row to one of ``n_partitions`` equal-sized rank ranges."""
        return self._part_at(self.position(), n_partitions)

    def met(self, n_partitions: int) -> Column:
        """Explode each row of the other layout over this layout's partitions with candidates."""
        n_candidates = self._below[_TOP_BAND - F.col("rung") + 1]
        start = F.lit(0).cast("bigint")
        return F.explode(
            F.when(
                n_candidates > 0,
                F.sequence(start, self._part_at(n_candidates - 1, n_partitions)),
            )
        )

    def _part_at(self, position: Column, n_partitions: int) -> Column:
        return F.call_function("div", position, F.lit(self.size // n_partitions + 1))


def _norm_band(length: Column) -> Column:
    """Map a norm monotonically to a band from 0 to the top band. Null maps to 0."""
    band = F.ceil(_BANDS_PER_OCTAVE * F.log2(F.greatest(length, F.lit(1.0))))
    return F.least(band, F.lit(_TOP_BAND)).cast("int")


def _best(matches: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], count)


def _quantize_vectors(
    rows: pa.Table, width: int, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a zero-padded matrix with one quantized vector per row."""
    matrix = np.zeros((len(rows), width), np.int64)
    is_present = (
        np.arange(width) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
    )
    components = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
    matrix[is_present] = np.floor(components * scale)
    return rows["id"].to_numpy(), matrix
