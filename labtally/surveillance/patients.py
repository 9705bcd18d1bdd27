"""Longitudinal analyses of patient culture histories.

Records without a real patient tend to share one placeholder ID, which skews the patient key.
Jobs in this module must not assume that a patient's history fits in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ANTIBIOTIC, EVENT, MONTH, PATIENT, SITE
from labtally.operators.fields import (
    resolve_field_ids,
    placed_events,
    filter_non_blank_values,
)
from labtally.operators.hot_keys import HOT_KEY_THRESHOLD, HotKeys
from labtally.operators.isolates import (
    RESULT_SETS,
    TIME_ORDER,
    Susceptibility,
    get_first_isolates,
    isolates,
)
from labtally.operators.sequences import SequenceSpec
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import resolve_output_folder
from labtally.sources.tables import Source, open_tables

_REQUIRED_PATIENT_COLUMNS = [PATIENT, "executiondate"]

# Sketches of 2 ** 15 buckets have a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def first_isolates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first isolate per patient, organism and year, so repeats do not bias rates."""
    first_isolates_df = get_first_isolates(
        isolates(open_tables(spark, source), settings), SITE
    )
    return first_isolates_df.select(
        PATIENT, "organism", "year", EVENT, "executiondate", SITE, "isolates"
    )


def infection_episodes(
    spark: SparkSession, source: Source, days: int = 14, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group cultures into fixed-length episodes per patient and organism.

    The first culture after an episode ends starts the next; cultures within an episode do not
    extend it. Each start depends on the previous one, so the history is folded in date order.
    Pre-aggregating by day bounds its length by the number of days rather than cultures.
    """

    def accumulate_episodes(episodes: Column, daily_record: Column) -> Column:
        latest_episode = F.get(episodes, 0)
        updated_episode = latest_episode.withField(
            "last_day", daily_record["last_day"]
        ).withField("isolates", latest_episode["isolates"] + daily_record["isolates"])
        return F.when(
            F.datediff(daily_record["first_day"], latest_episode["first_day"]) < days,
            F.concat(F.array(updated_episode), F.slice(episodes, 2, F.size(episodes))),
        ).otherwise(F.concat(F.array(daily_record), episodes))

    daily_struct = F.struct(
        F.col("day").alias("first_day"), F.col("day").alias("last_day"), "isolates"
    )
    initial_episodes = F.array().cast(
        "array<struct<first_day: date, last_day: date, isolates: bigint>>"
    )
    return (
        isolates(open_tables(spark, source), settings)
        .dropna(subset=_REQUIRED_PATIENT_COLUMNS)
        .groupBy(PATIENT, "organism", "day")
        .agg(F.count("*").alias("isolates"))
        .groupBy(PATIENT, "organism")
        .agg(F.sort_array(F.collect_list(daily_struct)).alias("history"))
        .select(
            PATIENT,
            "organism",
            F.inline(F.aggregate("history", initial_episodes, accumulate_episodes)),
        )
    )


def acquired_resistance(
    spark: SparkSession,
    source: Source,
    hot_events: int = HOT_KEY_THRESHOLD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find direct susceptible-to-resistant transitions per patient, organism and antibiotic.

    To mitigate skew, patient histories with more than ``hot_events`` events are split into ranges
    that are sorted in parallel. This does not affect the results.
    """
    tables = open_tables(spark, source)
    susceptibility = Susceptibility(tables, settings)
    cultures_df = susceptibility.isolates.select(
        PATIENT, "organism", *TIME_ORDER, *RESULT_SETS
    ).dropna()
    sequence_spec = SequenceSpec(
        [PATIENT, "organism", ANTIBIOTIC], TIME_ORDER, ["is_susceptible"]
    )
    hot_patients = HotKeys(tables.events, PATIENT, hot_events)
    results_df = sequence_spec.with_previous(
        cultures_df, hot_patients, expand=susceptibility.results
    )
    return results_df.filter("is_resistant AND previous.is_susceptible").select(
        EVENT,
        "organism",
        ANTIBIOTIC,
        PATIENT,
        F.col("previous")[EVENT].alias("previous_eventid"),
        F.datediff("executiondate", "previous.executiondate").alias("days_between"),
    )


def patient_transfers(
    spark: SparkSession,
    source: Source,
    max_days: int = 90,
    hot_events: int = HOT_KEY_THRESHOLD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count patient transfers between sites to show how resistant strains may spread.

    A transfer is two consecutive events of a patient at different sites within ``max_days``.
    ``after_resistance`` counts those whose first event had a resistant result. The configured
    placeholder patient IDs are excluded, because shared IDs would produce spurious transfers.
    """
    tables = open_tables(spark, source)
    results_df = filter_non_blank_values(
        tables.values, *resolve_field_ids(tables, settings.antibiotic_fields)
    )
    resistant_events_df = (
        results_df.filter(F.col("value") == settings.resistant).select(EVENT).distinct()
    )
    visits_df = (
        placed_events(tables)
        .select(PATIENT, SITE, *TIME_ORDER)
        .dropna()
        .filter(~F.col(PATIENT).isin(list(settings.placeholder_patients)))
    )
    visit_pairs_df = SequenceSpec(
        [PATIENT], TIME_ORDER, [SITE, "is_resistant"]
    ).with_previous(
        visits_df.join(
            resistant_events_df.withColumn("is_resistant", F.lit(True)), EVENT, "left"
        ),
        HotKeys(visits_df, PATIENT, hot_events),
    )
    previous_site = F.col("previous")[SITE]
    return (
        visit_pairs_df.filter(previous_site != F.col(SITE))
        .filter(F.datediff("executiondate", "previous.executiondate") <= max_days)
        .groupBy(previous_site.alias("from_sourceid"), F.col(SITE).alias("to_sourceid"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct(PATIENT).alias("patients"),
            F.count_if("previous.is_resistant").alias("after_resistance"),
        )
    )


def approx_distinct_patients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct patients per organism and year. A null year marks the all-years total.

    A HyperLogLog sketch per organism and month is written to ``target``. Sketches merge without
    double counting, so any longer period can be computed from that small table alone.
    """
    monthly_sketches_df = (
        isolates(open_tables(spark, source), settings)
        .dropna(subset=_REQUIRED_PATIENT_COLUMNS)
        .groupBy("organism", MONTH)
        .agg(
            F.count("*").alias("isolates"),
            F.hll_sketch_agg(PATIENT, _SKETCH_BITS).alias("patient_sketch"),
        )
    )
    stored_sketches_df = resolve_output_folder(
        spark, target, "patient-sketches"
    ).write_table(monthly_sketches_df)
    return (
        stored_sketches_df.withColumn("year", F.year(MONTH))
        .groupingSets([["organism", "year"], ["organism"]], "organism", "year")
        .agg(
            F.sum("isolates").alias("isolates"),
            F.hll_sketch_estimate(F.hll_union_agg("patient_sketch")).alias("patients"),
        )
    )
