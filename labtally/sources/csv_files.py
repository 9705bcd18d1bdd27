"""Read and write spreadsheet-compatible CSV files that round-trip strings unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from labtally.sources.storage import Location

# Spark's defaults would trim whitespace, escape with backslashes, truncate timestamps to
# milliseconds and infer the line separator from the first one found, even inside a quoted field.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: Location) -> None:
    """Write UTF-8 CSV files with headers to a new folder. Nulls are written as empty strings."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(folder.uri)


def read_csv(folder: Location, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on records that do not match the schema."""
    # Without this option, the parser silently drops NUL characters.
    reader = folder.spark.read.schema(schema).option("charToEscapeQuoteEscaping", '"')
    return reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        folder.uri
    )
