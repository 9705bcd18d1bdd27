"""Tests for the outbreak scan: injected outbreaks, false alarms, and parity with brute force."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date
from typing import NamedTuple

import pytest

from labtally.surveillance.tree_scan import CHILD_DOMINANCE_THRESHOLD, outbreak_scan
from tests.comparing import run_sql, fetch_statement_rows
from tests.labs import AMK, AMP, CIP, ORGANISM, Lab, make_empty_lab

NORTH, SOUTH, COUNTRY = 10, 20, 30


def add_isolates(lab: Lab, count: int, site: int, month: int, values: dict) -> None:
    for _ in range(count):
        lab.event(
            len(lab.rows["programstageinstance"]), site, f"2021-{month:02}-15", values
        )


@pytest.fixture
def quiet_lab(tmp_path) -> Lab:
    """Build four sites with growing volume, a stable organism mix, and a reporting gap at one."""
    lab = make_empty_lab(tmp_path)
    rng = random.Random(11)
    parents = {
        1: NORTH,
        2: NORTH,
        3: SOUTH,
        4: SOUTH,
        NORTH: COUNTRY,
        SOUTH: COUNTRY,
        COUNTRY: None,
    }
    for unit, parent in parents.items():
        lab.add("organisationunit", unit, parent, f"unit {unit}")
    for site, month in itertools.product([1, 2, 3, 4], range(1, 13)):
        for _ in range(0 if site == 4 and month < 7 else 20 + 5 * month):
            organism = rng.choice(["eco", "eco", "kpn"])
            result = rng.choice(["Resistant", "R"])
            add_isolates(lab, 1, site, month, {ORGANISM: organism, AMK: result})
    return lab


def test_volume_growth_and_reporting_gaps_raise_no_alarm(spark, quiet_lab):
    assert outbreak_scan(spark, quiet_lab.write()).collect() == []


def test_detects_org_unit_and_time_window_of_injected_outbreaks(spark, quiet_lab):
    for month in (3, 4):
        add_isolates(quiet_lab, 30, 3, month, {ORGANISM: "sau"})
    for site in (1, 2):
        add_isolates(
            quiet_lab,
            12,
            site,
            9,
            {ORGANISM: "eco", AMP: "Resistant", CIP: "Resistant"},
        )
    alarms = outbreak_scan(spark, quiet_lab.write()).collect()
    assert sorted(row[:7] for row in alarms) == [
        (3, "unit 3", "sau", None, date(2021, 3, 1), date(2021, 4, 30), 60),
        (
            NORTH,
            "unit 10",
            "eco",
            f"{AMP},{CIP}",
            date(2021, 9, 1),
            date(2021, 9, 30),
            24,
        ),
    ]


class Window(NamedTuple):
    ratio: float
    first: date
    last: date
    unit: int
    signal: tuple
    excess: float

    def overlaps(self, other) -> bool:
        return (
            self.signal == other.signal
            and self.first <= other.last
            and other.first <= self.last
        )


def scan_by_brute_force(folder: str, alpha: float) -> dict[tuple, float]:
    """Score every window of every series, then prune overlapping alarms using the scan's rules."""
    units = run_sql(folder, "FROM organisationunit").to_pylist()
    parents = {unit["organisationunitid"]: unit["parentid"] for unit in units}

    def get_chain(unit, seen=()):
        return (
            seen
            if unit is None or unit in seen
            else get_chain(parents.get(unit), (*seen, unit))
        )

    resistances_by_event = defaultdict(list)
    for result in fetch_statement_rows(folder, "worst_results"):
        if result["grade"] == 2:
            resistances_by_event[result["event"]].append(result["antibioticid"])
    counts = defaultdict(Counter)
    for isolate in fetch_statement_rows(folder, "isolates"):
        profile = (
            ",".join(map(str, sorted(resistances_by_event[isolate["event"]]))) or None
        )
        signals = {
            (None, None),
            (isolate["organism"], None),
            (isolate["organism"], profile),
        }
        for unit, signal in itertools.product(get_chain(isolate["sourceid"]), signals):
            if isolate["startdate"]:
                counts[unit, *signal][isolate["startdate"]] += 1

    windows, num_tests = [], 0
    for (unit, organism, profile), cases in counts.items():
        if organism is None:
            continue
        baseline = counts[unit, profile and organism, None]
        months = sorted(baseline)
        total_cases = cases.total()
        total_baseline = baseline.total()
        for start_index, start in enumerate(months):
            observed = window_baseline = 0
            for end in months[start_index:]:
                num_tests, observed, window_baseline = (
                    num_tests + 1,
                    observed + cases[end],
                    window_baseline + baseline[end],
                )
                if observed > (
                    expected := window_baseline / total_baseline * total_cases
                ):
                    terms = [
                        (observed, expected),
                        (total_cases - observed, total_cases - expected),
                    ]
                    log_likelihood_ratio = sum(
                        obs * math.log(obs / exp) for obs, exp in terms if obs
                    )
                    signal = (organism, profile)
                    excess = observed - expected
                    windows.append(
                        Window(log_likelihood_ratio, start, end, unit, signal, excess)
                    )

    candidates = []
    significant = [
        window for window in windows if num_tests * math.exp(-window.ratio) <= alpha
    ]
    for window in sorted(significant, key=lambda window: window[:3], reverse=True):
        if not any(
            other.unit == window.unit and other.overlaps(window) for other in candidates
        ):
            candidates.append(window)
    nested_pairs = [
        (child, ancestor)
        for child, ancestor in itertools.permutations(candidates, 2)
        if ancestor.unit in get_chain(child.unit)[1:] and child.overlaps(ancestor)
    ]
    redundant_ancestors = {
        ancestor
        for child, ancestor in nested_pairs
        if child.excess >= CHILD_DOMINANCE_THRESHOLD * ancestor.excess
        or child.ratio >= ancestor.ratio
    }
    subsumed = {
        child for child, ancestor in nested_pairs if ancestor not in redundant_ancestors
    }
    return {
        (alarm.first, alarm.last, alarm.unit, *alarm.signal): num_tests
        * math.exp(-alarm.ratio)
        for alarm in set(candidates) - redundant_ancestors - subsumed
    }


def test_scan_matches_brute_force(spark, quiet_lab):
    rng = random.Random(2)
    for _ in range(12):
        values = {
            ORGANISM: rng.choice(["kpn", "sau"]),
            rng.choice([AMP, CIP]): "Resistant",
        }
        site = rng.choice([1, 2, 3, 404, None])
        add_isolates(quiet_lab, rng.randint(5, 50), site, rng.randint(1, 12), values)
    quiet_lab.event(-1, 1, None, {ORGANISM: "sau"})
    folder = quiet_lab.write()
    alarms = outbreak_scan(spark, folder).collect()
    actual = {
        (start, end.replace(day=1), unit, organism, profile): p_value
        for unit, _, organism, profile, start, end, *_, p_value in alarms
    }
    assert len(actual) > 3
    assert actual == pytest.approx(
        scan_by_brute_force(folder, alpha=0.05), rel=1e-6, abs=0
    )
