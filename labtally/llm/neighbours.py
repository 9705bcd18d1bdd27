"""Approximate nearest neighbour search using a distributed kd-tree over ``projections``.

The top levels of the tree are fitted to a bounded sample and partition the rows into cells. The
lower levels are built within each task. A query searches its home cell first. Those results set a
minimum score (``floor``), and the query is then routed only to the cells that the early termination
test does not prune.

Large cells are split into shards, and the queries that probe them into blocks. Both are hashed by
id, so a heavily duplicated vector does not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.arrays import list_array, lengths_to_offsets, run_offsets
from labtally.llm.corpus import materialize_step
from labtally.llm.kd_tree import KdPartitioner
from labtally.llm.projections import ProjectedIndex, Projection
from labtally.llm.tasks import ship_code
from labtally.operators.lookups import prepare_lookup

_TILE_KEY = ("dimension", "cell", "shard", "block")
_PROJECTION_SCHEMA = "cell bigint, point array<double>, norm double"
_RESULT_SCHEMA = "query_id bigint, found array<struct<vec_id: bigint, score: double>>"
_QUERY_BATCH_SIZE = 256
_SAMPLE_PER_CELL = 32
_MIN_DEPTH = 3


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for approximate nearest neighbour search.

    Each true neighbour is found with probability at least ``confidence``. A task holds at most
    about ``shard_rows`` vectors and ``block_rows`` queries. There are up to ``2 ** max_depth``
    cells, and the driver holds 32 sampled projections and one bounding box per cell.
    """

    projections: int = 12
    confidence: float = 0.97
    shard_rows: int = 16_384
    block_rows: int = 4_096
    max_depth: int = 13
    seed: int = 0

    def projection(self) -> Projection:
        return Projection(self.projections, self.confidence, self.seed)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top ``count`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the inner product in double precision. Ties go to the smaller id, and
    a query never matches its own id. If there are at most ``count`` candidates, all are returned.

    Rows with a null id are ignored, as are vectors that are null, empty or zero or have a null or
    non-finite component. Only vectors of the same dimension are compared. Rows that share an id
    are deduplicated by keeping the lexicographically greatest vector.
    """
    if count < 1 or not 0 < config.confidence < 1:
        raise ValueError("count must be positive, and confidence between 0 and 1")
    index = VectorIndex(vectors, config)
    home_results, probes = index.search_at_home(queries, count)
    candidates = home_results.union(index.search(probes, count)).select(
        "query_id", F.inline("found")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)


class VectorIndex:
    """Valid vectors partitioned by cell and shard. ``cells`` has one row per non-empty cell."""

    def __init__(self, vectors: DataFrame, config: SearchConfig) -> None:
        ship_code(vectors.sparkSession)
        self._search = config
        self._projection = config.projection()
        valid_df, num_vectors = _valid_vectors(vectors)
        self._top = self._fitted_levels(valid_df, num_vectors)
        projected = self._placed(valid_df, self._top)
        coordinates = [F.col("point")[axis] for axis in range(config.projections)]
        self.cells = prepare_lookup(
            projected.groupBy("cell").agg(
                F.ceil(F.count("*") / config.shard_rows).alias("shards"),
                F.min("norm").alias("shortest"),
                F.max("norm").alias("radius"),
                F.array(*map(F.min, coordinates)).alias("low"),
                F.array(*map(F.max, coordinates)).alias("high"),
            )
        )
        self._stored = self._in_own_shard(projected)

    def search_at_home(
        self, queries: DataFrame, count: int
    ) -> tuple[DataFrame, DataFrame]:
        """Search each query's home shard and return the results and the remaining shard probes."""
        projected_queries, _ = materialize_step(
            self._placed(_valid_vectors(queries)[0], self._top), "queries"
        )
        default_min_score = F.lit(-math.inf)
        home_probes = self._in_own_shard(projected_queries).withColumn(
            "floor", default_min_score
        )
        home_results, _ = materialize_step(self.search(home_probes, count), "finds")

        min_score = F.get("found", count - 1)["score"].alias("floor")
        min_scores = home_results.select(F.col("query_id").alias("id"), min_score)
        queries_with_min_score = projected_queries.join(
            min_scores, "id", "left"
        ).withColumns(
            {"floor": F.coalesce("floor", default_min_score), "home": F.col("cell")}
        )
        routed, _ = materialize_step(
            self._with_cells_in_reach(queries_with_min_score), "routes"
        )
        probes = (
            routed.withColumn("cell", F.explode("cells"))
            .join(self.cells, "cell")
            .withColumn("shard", _explode_buckets("shards"))
            .filter(
                (F.col("cell") != F.col("home"))
                | (F.col("shard") != _hash_bucket("shards"))
            )
        )
        return home_results, probes

    def search(self, probes: DataFrame, count: int) -> DataFrame:
        """Return the top matches scoring at least ``floor`` for each (query, shard) probe."""
        probe_counts = probes.groupBy("cell", "shard").count().groupBy("cell")
        block_counts = prepare_lookup(
            probe_counts.agg(
                F.ceil(F.max("count") / self._search.block_rows).alias("blocks")
            )
        )
        vectors = self._stored.join(block_counts, "cell").withColumn(
            "block", _explode_buckets("blocks")
        )
        queries = probes.join(block_counts, "cell").withColumn(
            "block", _hash_bucket("blocks")
        )
        projection = self._projection
        return (
            vectors.select(*_TILE_KEY, "id", "vector", "radius")
            .groupBy(*_TILE_KEY)
            .cogroup(
                queries.select(*_TILE_KEY, "id", "vector", "floor").groupBy(*_TILE_KEY)
            )
            .applyInArrow(
                lambda shard, block: _search_tile(shard, block, count, projection),
                _RESULT_SCHEMA,
            )
        )

    def _fitted_levels(self, df: DataFrame, num_vectors: int) -> KdPartitioner:
        """Fit the top tree levels to a sample drawn by id hash, targeting one shard per cell."""
        required_depth = (num_vectors // self._search.shard_rows).bit_length()
        depth = min(max(required_depth, _MIN_DEPTH), self._search.max_depth)
        sample_size = _SAMPLE_PER_CELL * 2**depth
        sample = df.filter(
            F.pmod(F.xxhash64("id"), F.lit(num_vectors // sample_size + 1)) == 0
        )
        single_cell_partitioner = KdPartitioner(np.zeros((0, self._projection.axes)), 0)
        projected = self._placed(sample, single_cell_partitioner).select(
            F.xxhash64("id").alias("draw"), "point"
        )
        points = projected.orderBy("draw").limit(sample_size).toArrow()["point"]
        return KdPartitioner(_matrix(points, self._projection.axes), depth)

    def _placed(self, df: DataFrame, partitioner: KdPartitioner) -> DataFrame:
        """Add the projected unit vector as ``point``, its ``cell``, and the vector's ``norm``."""
        projection = self._projection

        def project_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            dimensions = batch["dimension"].to_numpy()
            points = np.empty((len(dimensions), projection.axes))
            norms = np.empty(len(dimensions))
            for dimension in np.unique(dimensions):
                mask = dimensions == dimension
                matrix = _matrix(batch["vector"].filter(mask), dimension)
                points[mask], norms[mask] = projection.directions(matrix)
            point_array = list_array(
                points.ravel(), np.arange(len(dimensions) + 1) * projection.axes
            )
            new_columns = {
                "cell": partitioner.cells(points),
                "point": point_array,
                "norm": norms,
            }
            return pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | new_columns
            )

        schema = f"{df.schema.toDDL()}, {_PROJECTION_SCHEMA}"
        return df.mapInArrow(lambda batches: map(project_batch, batches), schema)

    def _in_own_shard(self, projected: DataFrame) -> DataFrame:
        return projected.join(self.cells, "cell").withColumn(
            "shard", _hash_bucket("shards")
        )

    def _with_cells_in_reach(self, queries: DataFrame) -> DataFrame:
        """Add each query's candidate ``cells``, which may hold a score of at least ``floor``."""
        boxes = _BoundingBoxes(self.cells.toArrow(), self._projection)
        broadcast_boxes = queries.sparkSession.sparkContext.broadcast(boxes)
        passthrough_columns = ["id", "vector", "dimension", "home", "floor"]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                    yield chunk.select(passthrough_columns).append_column(
                        "cells", broadcast_boxes.value.in_reach(chunk)
                    )

        schema = (
            f"{queries.select(passthrough_columns).schema.toDDL()}, cells array<bigint>"
        )
        return queries.mapInArrow(route_queries, schema)


class _BoundingBoxes:
    """Per-cell bounding boxes around the projections of the lifted vectors."""

    def __init__(self, cells: pa.Table, projection: Projection) -> None:
        self._projection = projection
        self._cells = cells["cell"].to_numpy()
        self._radius = cells["radius"].to_numpy()
        low, high = (
            _matrix(cells[bound], projection.axes) for bound in ("low", "high")
        )
        norm_ratios = cells["shortest"].to_numpy() / self._radius
        lift = projection.lift(norm_ratios)
        self._low = np.minimum(low, low * norm_ratios[:, None]) + np.minimum(lift, 0)
        self._high = np.maximum(high, high * norm_ratios[:, None]) + np.maximum(lift, 0)

    def in_reach(self, queries: pa.RecordBatch) -> pa.ListArray:
        query_points = _matrix(queries["point"], self._projection.axes)
        norms, min_scores = (
            queries[name].to_numpy()[:, None] for name in ("norm", "floor")
        )
        squared_distances = np.zeros((len(queries), len(self._cells)))
        for coordinate, low, high in zip(
            query_points.T[:, :, None], self._low.T, self._high.T
        ):
            squared_distances += (coordinate - coordinate.clip(low, high)) ** 2
        in_range = squared_distances <= self._projection.reach(
            min_scores, norms, self._radius
        )
        return list_array(
            self._cells[in_range.nonzero()[1]], lengths_to_offsets(in_range.sum(axis=1))
        )


def _search_tile(
    shard: pa.Table, block: pa.Table, count: int, projection: Projection
) -> pa.Table:
    """Search a shard for a block of queries, fetching one extra match to allow for self-matches."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        block = block.sort_by("id")
        dimension = shard["dimension"][0].as_py()
        radius = shard["radius"][0].as_py()
        index = ProjectedIndex(
            _matrix(shard["vector"], dimension), count + 1, projection, radius
        )
        vector_ids = shard["id"].to_numpy()
        for batch in block.to_batches(_QUERY_BATCH_SIZE):
            queries = _matrix(batch["vector"], dimension)
            query_idx, vector_idx, scores = index.search(
                queries, batch["floor"].to_numpy()
            )
            query_ids, neighbour_ids = (
                batch["id"].to_numpy()[query_idx],
                vector_ids[vector_idx],
            )
            results.append(
                tuple(
                    column[query_ids != neighbour_ids]
                    for column in (query_ids, neighbour_ids, scores)
                )
            )
    query_ids, neighbour_ids, scores = map(np.concatenate, zip(*results))
    offsets = run_offsets(query_ids)
    entries = pa.StructArray.from_arrays([neighbour_ids, scores], ["vec_id", "score"])
    return pa.table(
        {"query_id": query_ids[offsets[:-1]], "found": list_array(entries, offsets)}
    )


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(-1, width)


def _valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated (``id``, ``vector``, ``dimension``) rows and their count."""
    vector = F.col("embedding")
    # Spark orders NaN above infinity, and array_contains returns null if the value is absent and
    # the array contains nulls.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_finite = ~F.array_contains(vector, math.inf) & (max_abs < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_finite & (max_abs > 0)
    ).select(F.col("vec_id").cast("bigint").alias("id"), vector.alias("vector"))
    num_rows, num_distinct_ids = valid_df.agg(
        F.count("*"), F.count_distinct("id")
    ).first()
    if num_rows > num_distinct_ids:
        valid_df, _ = materialize_step(
            valid_df.groupBy("id").agg(F.max("vector").alias("vector")), "vectors"
        )
    return valid_df.withColumn("dimension", F.size("vector")), num_distinct_ids


def _hash_bucket(num_buckets_col: str) -> Column:
    """Hash ``id`` to a bucket, salted with the column name so shards and blocks are independent."""
    return F.pmod(F.xxhash64("id", F.lit(num_buckets_col)), F.col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))
