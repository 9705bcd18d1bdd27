"""Helpers for running vectorised Python in Spark tasks on text chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.arrays import lengths_to_offsets, chunk_slices
from labtally.sources.storage import get_shared_folder

# Intermediate arrays can use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2**21

_ARCHIVE = "labtally-code.zip"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_code(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even if it is not installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = get_shared_folder(spark).new_scratch_folder("code")
        folder.create_file(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / _ARCHIVE).uri)
    _shipped_contexts.add(spark.sparkContext)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their last column. An oversized text gets its own chunk."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _text_slices(batch.columns[-1]))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict[str, object]], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk from :func:`chunk_text_batches` to build the output columns."""
    ship_code(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in chunk_text_batches(batches)
        ),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts, with one result per text."""
    ship_code(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in _text_slices(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), CHUNK_BYTES
    )
