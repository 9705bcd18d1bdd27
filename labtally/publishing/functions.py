"""Publish the output of catalog table functions, so new reports can be defined in SQL alone.

Function output is untrusted, so it is evaluated once and validated before the target is modified.
Validation covers only the counts, not the underlying records.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from labtally.columns import OPTION_COMBO, MEASURE, MONTH, SITE
from labtally.errors import PublishRefused, SourceError
from labtally.functions.dates import month_end, month_start
from labtally.plans.presets import SCHEDULED_REPORTS
from labtally.publishing.publisher import Publisher
from labtally.publishing.runs import open_target
from labtally.publishing.staging import (
    StagedCounts,
    combine_staged_counts,
    stage_counts,
)
from labtally.settings import DEFAULTS, Settings
from labtally.sources.catalog import Database, IsolatedSession, validate_identifier
from labtally.sources.storage import scratch_scope
from labtally.sources.tables import Source, open_tables

_EXPECTED_COLUMN_TYPES = {
    MEASURE: IntegralType,
    SITE: IntegralType,
    MONTH: DateType,
    "enddate": DateType,
    OPTION_COMBO: IntegralType,
    "value": IntegralType,
}


@scratch_scope()
def publish_functions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str,
    functions: Sequence[str] = SCHEDULED_REPORTS,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Call a database's SQL functions as currently defined and publish the results in one commit.

    Each function takes no arguments and returns the integer columns ``deid``, ``sourceid``,
    ``categoryoptioncomboid`` and ``value``, plus the month bounds ``startdate`` and ``enddate``.
    Extra columns are ignored, identical rows are deduplicated, and rows with no site or month are
    skipped.

    Nothing is published if any row has a null measure, option combo or value, has date bounds that
    are not a calendar month, or duplicates a key within or across functions. The source only
    provides the period types and the seed rows for a new target. Returns the full value table after
    the write.
    """
    if (
        isinstance(functions, str)
        or not functions
        or len(set(functions)) < len(functions)
    ):
        raise ValueError(f"list one or more functions, each once; got {functions!r}")
    session = IsolatedSession(Database(spark, database))
    queries = {name: _build_validated_call(session, name) for name in functions}
    tables = open_tables(spark, source)
    publisher = Publisher(tables, open_target(tables, target), run_time, settings)
    publisher.publish(
        combine_staged_counts(
            [
                _stage_function_counts(name, session.read(query))
                for name, query in queries.items()
            ]
        )
    )
    return publisher.store.current().values


def _build_validated_call(session: IsolatedSession, name: str) -> str:
    """Validate a function's output schema and return the query that selects its counts."""
    call_sql = f"`{validate_identifier(name, 'function')}`()"
    try:
        schema = session.sql(f"SELECT * FROM {call_sql}").schema
    except AnalysisException as error:
        raise SourceError(
            f"function {name} cannot be called: {error.getCondition()}"
        ) from error
    actual_types = {field.name.lower(): field.dataType for field in schema}
    select_exprs = []
    for column, expected_type in _EXPECTED_COLUMN_TYPES.items():
        sql_type = "date" if expected_type is DateType else "bigint"
        if not isinstance(actual_types.get(column), expected_type):
            actual_type = (
                actual_types[column].simpleString()
                if column in actual_types
                else "missing"
            )
            raise SourceError(
                f"column {name}.{column} is {actual_type}, expected {sql_type}"
            )
        select_exprs.append(f"CAST({column} AS {sql_type}) AS {column}")
    return f"SELECT {', '.join(select_exprs)} FROM {call_sql}"


def _stage_function_counts(name: str, counts: DataFrame) -> StagedCounts:
    is_calendar_month = (F.col(MONTH) == month_start(MONTH)) & F.col(
        "enddate"
    ).eqNullSafe(month_end(MONTH))
    has_required_fields = (
        F.col(MEASURE).isNotNull()
        & F.col(OPTION_COMBO).isNotNull()
        & F.col("value").isNotNull()
    )
    invalid_rows = counts.dropna(subset=[SITE, MONTH]).filter(
        ~(is_calendar_month & has_required_fields)
    )
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    if example := invalid_rows.select(row_json).first():
        raise PublishRefused(
            f"function {name} returns {example[0]}, which is no monthly count"
        )
    return stage_counts(name, counts)
