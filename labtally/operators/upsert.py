"""Upsert new counts into the stored values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.columns import STORED_KEY


def upsert_values(
    stored: DataFrame, counts: DataFrame, author: str, run_time: datetime
) -> DataFrame:
    """Insert counts with new keys and update rows with existing keys. Nothing is deleted.

    An update sets ``value`` to the count, ``storedby`` to the author and ``lastupdated`` to the
    run time, and preserves all other columns, including nulls. The result has the stored columns
    plus the flags ``is_inserted`` and ``is_updated``.
    """
    target_df = stored.withColumn("is_stored", F.lit(True))
    source_df = counts.select(
        *STORED_KEY,
        F.col("value").cast(stored.schema["value"].dataType).alias("count"),
        F.lit(True).alias("is_counted"),
    )
    in_source = F.col("is_counted").isNotNull()
    is_inserted = F.col("is_stored").isNull()
    on_upsert = {
        "value": F.col("count"),
        "storedby": F.lit(author),
        "lastupdated": F.lit(run_time),
    }
    on_insert = {
        "created": F.lit(run_time),
        "followup": F.lit(False),
        "deleted": F.lit(False),
    }
    merged_cols = {
        name: F.when(condition, new_value).otherwise(F.col(name))
        for condition, assignments in ((in_source, on_upsert), (is_inserted, on_insert))
        for name, new_value in assignments.items()
    }
    return (
        target_df.join(source_df, STORED_KEY, "full_outer")
        .withColumns(
            merged_cols
            | {"is_inserted": is_inserted, "is_updated": in_source & ~is_inserted}
        )
        .select(*stored.columns, "is_inserted", "is_updated")
    )


def replace_values(
    stored: DataFrame, figures: DataFrame, run_time: datetime
) -> DataFrame:
    """Like :func:`upsert_values`, for rows with their own author, timestamp, comment and flags.

    Incoming rows overwrite all of those columns, even with nulls. Only ``created`` is preserved
    on update; on insert it is set to the run time.
    """
    update_fields = [
        field for field in stored.schema if field.name not in (*STORED_KEY, "created")
    ]
    payload = F.struct(
        *(
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in update_fields
        )
    )
    target_df = stored.withColumn("is_stored", F.lit(True))
    source_df = figures.select(*STORED_KEY, payload.alias("figure"))
    in_source = F.col("figure").isNotNull()
    is_inserted = F.col("is_stored").isNull()
    merged_cols = {
        field.name: F.when(in_source, F.col("figure")[field.name]).otherwise(
            F.col(field.name)
        )
        for field in update_fields
    }
    merged_cols["created"] = F.when(is_inserted, F.lit(run_time)).otherwise(
        F.col("created")
    )
    return (
        target_df.join(source_df, STORED_KEY, "full_outer")
        .withColumns(
            merged_cols
            | {"is_inserted": is_inserted, "is_updated": in_source & ~is_inserted}
        )
        .select(*stored.columns, "is_inserted", "is_updated")
    )
