"""Tests that compare sketch-based estimates and samples with exact results."""

import math
from collections import Counter
from datetime import datetime

import pytest

from labtally import LabTables, quality, surveillance
from labtally.statements import load_statement
from tests.comparing import run_sql
from tests.labs import NOTES, ORGANISM


@pytest.fixture(params=["messy_tables", "medium_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(folder: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def assert_patient_counts_are_close(spark, folder):
    expected = run_reference_query(
        folder,
        f"""SELECT organism, year, count(*) AS isolates, count(DISTINCT patient) AS patients
            FROM ({load_statement("isolates")}) WHERE patient IS NOT NULL AND year IS NOT NULL
            GROUP BY organism, ROLLUP (year)""",
    )
    actual = {
        row[:2]: row
        for row in surveillance.approx_distinct_patients(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    for organism, year, isolates, patients in expected:
        assert actual[organism, year].isolates == isolates
        assert actual[organism, year].patients == pytest.approx(patients, rel=0.03)


def test_approx_distinct_patients(spark, folder):
    assert_patient_counts_are_close(spark, folder)


def test_approx_distinct_patients_at_high_cardinality(spark, lab):
    for event_id in range(10, 60_000):
        lab.event(
            event_id,
            1,
            str(datetime(2020 + event_id % 2, 1 + event_id % 11, 1)),
            {ORGANISM: "eco"},
            event_id // 3,
        )
    assert_patient_counts_are_close(spark, lab.write())


def test_approx_delay_percentiles(spark, folder):
    delays = dict(
        run_reference_query(
            folder,
            """SELECT organisationunitid,
                      list(floor((epoch_us(created) - epoch_us(executiondate)) / 1e6)) AS delays
               FROM programstageinstance WHERE created IS NOT NULL AND executiondate IS NOT NULL
               GROUP BY ALL""",
        )
    )
    actual = quality.approx_reporting_delay(spark, folder).collect()
    assert {row.sourceid: row.events for row in actual} == {
        site: len(site_delays) for site, site_delays in delays.items()
    }
    for site, event_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays[site]
            assert (
                sum(delay < estimate for delay in delays[site])
                <= (quantile + 0.002) * event_count
            )
            assert (
                sum(delay <= estimate for delay in delays[site])
                >= (quantile - 0.002) * event_count
            )


def assert_frequent_values_are_close(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT dataelementid, value, count(*) AS n,
                  CAST(sum(n) OVER (PARTITION BY dataelementid) AS BIGINT) AS total
           FROM trackedentitydatavalue WHERE value <> '' GROUP BY dataelementid, value""",
    )
    actual = {
        row[:2]: row for row in quality.approx_frequent_values(spark, folder).collect()
    }
    for field, value, count, total in expected:
        if row := actual.pop((field, value), None):
            assert row.field_rows == total and count >= 0.005 * total
            assert abs(row.value_rows - count) <= 0.0025 * total
        else:
            assert count < 0.01 * total
    assert not actual


def test_approx_frequent_values(spark, folder):
    assert_frequent_values_are_close(spark, folder)


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, lab):
    for i in range(50_000):
        lab.value(1, NOTES, "early" if i < 500 else "late" if i > 49_800 else str(i))
    assert_frequent_values_are_close(spark, lab.write())


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, folder):
    strata = run_reference_query(
        folder,
        f"""SELECT sourceid, year, list(event ORDER BY event) AS events
            FROM ({load_statement("placed_events")}) WHERE sourceid IS NOT NULL AND year IS NOT NULL
            GROUP BY ALL""",
    )
    events_by_stratum = {(site, year): events for site, year, events in strata}
    sample = quality.audit_sample(spark, folder).collect()
    assert len({row.programstageinstanceid for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: min(20, len(event_ids))
        for stratum, event_ids in events_by_stratum.items()
    }
    ranks = []
    for event_id, site, year, size, weight in sample:
        assert size == len(events_by_stratum[site, year]) and weight == size / min(
            size, 20
        )
        if size > 20:
            ranks.append((events_by_stratum[site, year].index(event_id) + 0.5) / size)
    assert sum(ranks) / len(ranks) == pytest.approx(0.5, abs=1 / math.sqrt(len(ranks)))


def test_audit_sample_depends_on_seed_not_partitioning(spark, messy_tables):
    tables = LabTables.from_folder(spark, messy_tables)
    sample = set(quality.audit_sample(spark, tables).collect())
    repartitioned = tables.replace(events=tables.events.repartition(5))
    assert set(quality.audit_sample(spark, repartitioned).collect()) == sample
    assert set(quality.audit_sample(spark, tables, seed=1).collect()) != sample
