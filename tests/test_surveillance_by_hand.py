"""Test surveillance metrics against hand-calculated values, on both sides of each boundary."""

import random
from datetime import date, datetime
from itertools import count

import pytest

from labtally import Settings, surveillance
from tests.comparing import assert_rows
from tests.labs import (
    ADMITTED,
    AGE,
    AMK,
    AMP,
    CIP,
    GEN,
    ORGANISM,
    SAMPLE,
    SEX,
    WARD,
    make_empty_lab,
)

R = "Resistant"
I = "Intermediate"
S = "Susceptible"


@pytest.fixture
def lab(tmp_path):
    return make_empty_lab(tmp_path)


@pytest.fixture
def culture(lab):
    """Return a function that adds events with IDs from 1. The organism defaults to ``eco``."""
    event_ids = count(1)

    def add_events(values=None, day="2021-01-01", site=1, patient=None, times=1):
        for _ in range(times):
            lab.event(
                next(event_ids), site, day, {ORGANISM: "eco"} | (values or {}), patient
            )

    return add_events


def test_episode_ends_thirteen_days_after_start_date(spark, lab, culture):
    for day in ("01 23:00", "14 23:59", "15", "28", "29"):
        culture(day=f"2021-01-{day}", patient=1)
    culture(day=None, patient=1)
    culture()
    assert_rows(
        surveillance.infection_episodes(spark, lab.write()),
        (1, "eco", date(2021, 1, 1), date(2021, 1, 14), 2),
        (1, "eco", date(2021, 1, 15), date(2021, 1, 28), 2),
        (1, "eco", date(2021, 1, 29), date(2021, 1, 29), 1),
    )


def test_top_organisms_breaks_ties_by_name_and_computes_share_of_total(
    spark, lab, culture
):
    for organism, times in {"eco": 3, "kpn": 2, "aba": 2, "sau": 1}.items():
        culture({ORGANISM: organism, SAMPLE: "BLOOD"}, times=times)
    culture({SAMPLE: "BLOOD"}, site=None)
    culture()
    assert_rows(
        surveillance.top_organisms(spark, lab.write(), places=2),
        (1, "BLOOD", 1, "eco", 3, 0.375),
        (1, "BLOOD", 2, "aba", 2, 0.25),
        (None, "BLOOD", 1, "eco", 1, 1.0),
    )


def test_first_isolates_are_selected_per_year(spark, lab, culture):
    culture({AMK: R}, "2021-12-31 23:59", patient=1)
    culture({AMK: S}, "2021-05-01", site=2, patient=1)
    culture({AMK: R}, "2021-05-01", site=3, patient=1)
    culture({AMK: R}, "2022-01-01", site=None, patient=1)
    folder = lab.write()
    assert_rows(
        surveillance.first_isolates(spark, folder),
        (1, "eco", 2021, 2, datetime(2021, 5, 1), 2, 3),
        (1, "eco", 2022, 4, datetime(2022, 1, 1), None, 1),
    )
    antibiogram_df = surveillance.first_isolate_antibiogram(spark, folder)
    assert_rows(
        antibiogram_df.select("year", "tested", "resistant"), (2021, 1, 0), (2022, 1, 1)
    )


def test_antibiogram_uses_most_resistant_result(spark, lab, culture):
    for result in (S, R, I, S, "R"):
        culture({AMK: result})
    lab.value(1, AMK, R)
    assert_rows(
        surveillance.antibiogram(spark, lab.write()),
        (2021, "eco", AMK, 4, 2, 1, 1, 0.5, 0.150036, 0.849964),
    )


def test_empty_months_count_toward_twelve_month_windows(spark, lab, culture):
    results_by_month = {
        "2020-01": R,
        "2020-12": S,
        "2021-01": S,
        "2021-12": R,
        "2022-01": R,
    }
    for month, result in results_by_month.items():
        culture({AMK: result}, f"{month}-15")
    assert_rows(
        surveillance.resistance_trend(spark, lab.write()).drop(
            "organism", "antibioticid"
        ),
        (date(2020, 1, 1), 1, 1, 1.0, None),
        (date(2020, 12, 1), 1, 0, 0.5, None),
        (date(2021, 1, 1), 1, 0, 0.0, 1.0),
        (date(2021, 12, 1), 1, 1, 0.5, 0.5),
        (date(2022, 1, 1), 1, 1, 1.0, 0.0),
    )


def test_odds_ratio_is_pooled_across_sites_and_null_for_zero_denominator(
    spark, lab, culture
):
    contingency_cells = [("ICU", R), ("ICU", I), ("OPD", R), ("OPD", S)]
    for site, counts in {1: (2, 1, 1, 2), 2: (1, 1, 1, 1)}.items():
        for (ward, result), times in zip(contingency_cells, counts):
            culture({WARD: ward, AMK: result}, site=site, times=times)
    culture({WARD: "ICU", AMP: R})
    culture({WARD: "OPD", AMP: S})
    culture({AMP: R})
    assert_rows(
        surveillance.icu_resistance_odds(spark, lab.write()),
        ("eco", AMK, 5, 3, 5, 2, (4 / 6 + 1 / 4) / (1 / 6 + 1 / 4)),
        ("eco", AMP, 1, 1, 1, 0, None),
    )


def test_multidrug_resistance_requires_three_antibiotic_classes(spark, lab, culture):
    lab.row("dataelement", GEN)["attributevalues"] = lab.row("dataelement", AMK)[
        "attributevalues"
    ]
    culture({AMK: R, AMP: R, CIP: I})
    culture({AMK: R, AMP: R, CIP: S, GEN: R})
    culture({AMK: R, AMP: R, GEN: R})
    assert_rows(
        surveillance.multidrug_resistance(spark, lab.write()),
        (1, 2021, "eco", 2, 1, 0.5),
    )


def test_outbreak_signal_requires_over_three_stddevs_and_a_year_of_history(
    spark, lab, culture
):
    # With 12 isolates in the prior year, 4 in a month is exactly the mean + 3 standard deviations.
    for site, baseline_day, isolate_count in [
        (1, "01-31", 4),
        (2, "01-31", 5),
        (3, "02-01", 5),
    ]:
        culture(day=f"2020-{baseline_day}", site=site, times=12)
        culture(site=site, times=isolate_count)
    for site, isolate_count in [(4, 2), (5, 3)]:
        culture(day="2019-12-31", site=site)
        culture(site=site, times=isolate_count)
    assert_rows(
        surveillance.outbreak_signals(spark, lab.write()),
        (2, "eco", date(2021, 1, 1), 5, 12, 1.0),
        (5, "eco", date(2021, 1, 1), 3, 0, 0.0),
    )


def test_transfers_exclude_placeholder_patients(spark, lab, culture):
    for patient, arrival in {
        1: "2021-04-01",
        2: "2021-04-02",
        999999: "2021-01-02",
    }.items():
        culture({AMK: R if patient == 1 else S}, patient=patient)
        culture(day=arrival, site=2, patient=patient)
    folder = lab.write()
    assert_rows(surveillance.patient_transfers(spark, folder), (1, 2, 1, 1, 1))
    settings = Settings(placeholder_patients=())
    assert_rows(
        surveillance.patient_transfers(spark, folder, settings=settings),
        (1, 2, 2, 2, 1),
    )


def test_selective_testing_flags_biased_site_and_ignores_random_variation(
    spark, lab, culture
):
    rng = random.Random(1)
    for site in range(100):
        for _ in range(50):
            panel = {
                antibiotic: S for antibiotic in (AMP, CIP, GEN) if rng.random() < 0.7
            }
            if site == 13 and rng.random() < 0.8:
                panel.pop(CIP, None)
            culture({AMK: S} | panel, site=site)
    rows = surveillance.selective_testing(spark, lab.write()).collect()
    assert len(rows) == 400
    assert [(row.sourceid, row.antibioticid) for row in rows if row.is_selective] == [
        (13, CIP)
    ]
    assert all(row.p_value <= row.adjusted_p <= 1 for row in rows)


def test_significant_but_small_testing_gap_is_not_selective(spark, lab, culture):
    culture({AMK: S, AMP: S}, times=500)
    culture({AMK: S, AMP: S}, site=2, times=450)
    culture({AMK: S}, site=2, times=50)
    significant_df = surveillance.selective_testing(spark, lab.write()).filter(
        "adjusted_p < 1e-9"
    )
    expected_row = (2, 2021, "eco", AMP, 500, 450, 0.9, 1.0, False)
    assert_rows(significant_df.drop("p_value", "adjusted_p"), expected_row)


def test_empiric_coverage_is_weighted_by_organism_frequency(spark, lab, culture):
    culture({SAMPLE: "BLOOD", AMK: S})
    culture({SAMPLE: "BLOOD", AMP: R}, times=2)
    culture({SAMPLE: "BLOOD", AMK: R, ORGANISM: "kpn"})
    assert_rows(
        surveillance.empiric_coverage(spark, lab.write()),
        (2021, "BLOOD", AMK, 4, 2, 1.0, 0.75),
        (2021, "BLOOD", AMP, 4, 2, 0.75, 0.0),
    )


def test_site_resistance_ratio_adjusts_for_case_mix(spark, lab, culture):
    culture({AMK: R, AMP: S})
    culture({AMK: S}, site=2, times=3)
    culture({AMP: S}, site=3)
    assert_rows(
        surveillance.site_resistance_ratio(spark, lab.write()),
        (1, 2021, 2, 1, 0.25, 4.0),
        (2, 2021, 3, 0, 0.75, 0.0),
        (3, 2021, 1, 0, 0.0, None),
    )


def test_acquired_resistance_requires_previous_result_to_be_susceptible(
    spark, lab, culture
):
    for day, result in enumerate((S, I, R, S, R, R), start=1):
        culture({AMK: result}, f"2021-01-0{day}", patient=9)
    assert_rows(
        surveillance.acquired_resistance(spark, lab.write()), (5, "eco", AMK, 9, 4, 1)
    )


def test_co_resistance_and_frequent_resistance_sets(spark, lab, culture):
    for results, times in {(R, R): 10, (R, I): 5, (S, S): 5}.items():
        culture(dict(zip((AMK, AMP), results)), times=times)
    culture({ORGANISM: "kpn", AMK: R}, times=9)
    folder = lab.write()
    assert_rows(
        surveillance.co_resistance(spark, folder),
        ("eco", AMK, AMP, 10, 5, 0, 5, 3**-0.5),
    )
    assert_rows(
        surveillance.frequent_resistance_sets(spark, folder),
        ("eco", f"{AMK}", 1, 15, 0.75),
        ("eco", f"{AMP}", 1, 10, 0.5),
        ("eco", f"{AMK},{AMP}", 2, 10, 0.5),
    )


def test_subtotals_count_isolate_with_two_samples_once(spark, lab, culture):
    culture({SAMPLE: "BLOOD"}, patient=1, times=2)
    lab.value(1, SAMPLE, "URINE")
    assert_rows(
        surveillance.organism_subtotals(spark, lab.write()).drop(
            "organism", "year", "ward"
        ),
        *((level, "BLOOD", 2, 1) for level in ("sample_ward", "sample")),
        *((level, "URINE", 1, 1) for level in ("sample_ward", "sample")),
        *((level, None, 2, 1) for level in ("ward", "total")),
    )


def test_age_band_and_hospital_origin_boundaries(spark, lab, culture):
    culture({AMK: R, AGE: "14", SEX: "F", ADMITTED: "2020-12-30"})
    culture({AMK: S, AGE: "15", SEX: "M", ADMITTED: "2020-12-29"})
    culture({AMK: S, AGE: "65", SEX: "f", ADMITTED: "2021-01-02"})
    culture({AMK: S, AGE: "100"})
    assert_rows(
        surveillance.resistance_by_patient_group(spark, lab.write()),
        ("eco", AMK, "0-14", "F", "community", 1, 1),
        ("eco", AMK, "15-64", "M", "hospital", 1, 0),
        ("eco", AMK, "65+", "unknown", "unknown", 1, 0),
        ("eco", AMK, "unknown", "unknown", "unknown", 1, 0),
    )


def test_clusters_link_transitively_by_site_or_patient_within_fourteen_days(
    spark, lab, culture
):
    profile = {AMK: R, AMP: R, CIP: R}
    culture(profile)
    culture(profile, "2021-01-15", patient=7)
    culture(profile | {GEN: R}, "2021-01-29", site=2, patient=7)
    culture(profile, "2021-01-30")
    assert_rows(
        surveillance.resistance_clusters(spark, lab.write()),
        *((event_id, "eco", 1, 3, 2) for event_id in (1, 2, 3)),
    )
