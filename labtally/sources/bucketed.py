"""Write the source tables in a bucketed, partitioned layout optimised for the jobs."""

from __future__ import annotations

from labtally.columns import ELEMENT, EVENT
from labtally.sources.schemas import SCHEMAS
from labtally.sources.tables import LabTables


def save_bucketed(tables: LabTables, namespace: str, buckets: int) -> LabTables:
    """Copy the tables into an existing catalog namespace that does not already contain them.

    Events and values are bucketed identically by event, so joining or grouping by event needs no
    shuffle. Values are also partitioned by field to enable partition pruning.
    The copy costs about as much as one report run and pays off from the second job that reads it.
    """
    for name in SCHEMAS:
        df = tables.table(name)
        if EVENT in df.columns:
            writer = (
                df.repartition(buckets, EVENT)
                .write.bucketBy(buckets, EVENT)
                .sortBy(EVENT)
            )
            if ELEMENT in df.columns:
                writer = writer.partitionBy(ELEMENT)
        else:
            writer = df.write
        writer.format("parquet").saveAsTable(f"{namespace}.{name}")
    return LabTables.from_catalog(tables.spark, namespace)
