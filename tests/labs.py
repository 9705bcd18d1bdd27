"""Small surveillance datasets for tests. All data is synthetic, including the malformed text."""

from __future__ import annotations

import calendar
import itertools
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from labtally.settings import DEFAULTS
from labtally.sources.schemas import SCHEMAS

ORGANISM, SAMPLE, WARD, AGE, SEX, ADMITTED, NOTES = range(1, 8)
AMK, AMP, CIP, GEN, COL = range(11, 16)
ECO, KPN, ECO_AW, KPN_AW = 101, 102, 111, 112
MONTHLY, QUARTERLY, YEARLY, CAMPAIGN = 1, 2, 3, 4

BY_SAMPLE = DEFAULTS.sample_only_combo_id
BY_WARD = 200
BY_RESULT = 300
BY_WARD_RESULT = 400
BY_WARD_SEX = 500
ANTIBIOTICS = [DEFAULTS.antibiotic_group_uid]
GRADES = ("Resistant", "Intermediate", "Susceptible")
OLD_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


class Lab:
    """Test data builder holding twelve tables as row lists that can be rewritten after changes."""

    def __init__(self, folder: Path) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self.options: dict[str, int] = {}
        self._cells: dict[tuple, int] = {}
        self._folder = folder
        self._copies = itertools.count()

    def add(self, table: str, *args, **kwargs) -> dict:
        row = dict(zip(SCHEMAS[table].names, args)) | kwargs
        self.rows[table].append(row)
        return row

    def row(self, table: str, key: int) -> dict:
        return next(
            row for row in self.rows[table] if row[SCHEMAS[table].names[0]] == key
        )

    def element(self, key: int, code: str | None, tags=(), **overrides) -> None:
        defaults = {
            "uid": f"u{key}",
            "name": f"n{key}",
            "attributevalues": tag_list(tags),
        }
        self.add("dataelement", key, code=code, **(defaults | overrides))

    def option(self, code: str | None, category: str, tags=()) -> int:
        key = 101676 + len(self.rows["dataelementcategoryoption"])
        self.add(
            "dataelementcategoryoption",
            key,
            f"u{key}",
            code,
            code,
            [category],
            tag_list(tags),
        )
        self.options.setdefault(code, key)
        return key

    def combo(self, key: int, *dimensions: list[str]) -> None:
        self.add("categorycombo", key, f"u{key}", f"n{key}", ["sample"])
        for codes in itertools.product(*dimensions):
            self._cells[key, frozenset(codes)] = self.new_cell(
                key, map(self.options.get, codes)
            )

    def new_cell(self, combo_id: int, option_ids) -> int:
        cell = 1000 + len(self.rows["categorycombos_optioncombos"])
        self.add("categoryoptioncombo", cell, f"u{cell}", f"n{cell}")
        self.add("categorycombos_optioncombos", combo_id, cell)
        for option_id in option_ids:
            self.add("categoryoptioncombos_categoryoptions", cell, option_id)
        return cell

    def cell(self, combo_id: int, *codes: str) -> int:
        return self._cells[combo_id, frozenset(codes)]

    def month(
        self, key: int, year: int, month: int, period_type: int = MONTHLY
    ) -> None:
        end_date = date(year, month, calendar.monthrange(year, month)[1])
        self.add("reportperiod", key, period_type, date(year, month, 1), end_date)

    def event(
        self, key: int, site, timestamp: str | None, texts: dict, patient=None
    ) -> None:
        sampled_at = timestamp and datetime.fromisoformat(timestamp)
        self.add(
            "programstageinstance",
            key,
            sampled_at,
            site,
            patient,
            "COMPLETED",
            False,
            sampled_at,
        )
        for field_id, text in texts.items():
            self.value(key, field_id, text, sampled_at)

    def value(
        self, event_id: int, field_id: int, text: str | None, updated_at=None
    ) -> None:
        self.add("trackedentitydatavalue", event_id, field_id, text, updated_at)

    def stored(
        self, measure: int, period: int, site: int, cell: int, value, **overrides
    ) -> dict:
        audit = {
            "storedby": "clerk",
            "created": OLD_TIMESTAMP,
            "lastupdated": OLD_TIMESTAMP,
        }
        return self.add(
            "datavalue", measure, period, site, cell, 20, value, **(audit | overrides)
        )

    def drop_events(self, *keys: int) -> None:
        """Remove the given events, or all events and their values if none is given."""
        events = self.rows["programstageinstance"]
        events[:] = [
            row for row in events if keys and row["programstageinstanceid"] not in keys
        ]
        if not keys:
            self.rows["trackedentitydatavalue"].clear()

    def write(self) -> str:
        folder = self._folder / f"copy{next(self._copies)}"
        folder.mkdir(parents=True)
        for name, rows in self.rows.items():
            write_rows(rows, name, folder / f"{name}.parquet")
        return str(folder)


def write_rows(rows: list[dict], table: str, path: Path) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros, so that any job that reads one of them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def tag_list(tags) -> list:
    return [tag and {"attributeid": tag[0], "value": tag[1]} for tag in tags]


def make_empty_lab(folder: Path) -> Lab:
    """Build clean metadata for two organisms and five antibiotics, the last outside the group."""
    lab = Lab(folder)
    for key, name in enumerate(
        ["Monthly", "Quarterly", "Yearly", "Campaign"], start=MONTHLY
    ):
        lab.add("periodtype", key, name)
    lab.element(ORGANISM, "organism")
    lab.element(SAMPLE, "sample", uid=DEFAULTS.sample_uid)
    lab.element(WARD, "WARD_TYPE")
    lab.element(AGE, "AGE", valuetype="INTEGER")
    lab.element(SEX, "SEX")
    lab.element(ADMITTED, "ADMITTED", valuetype="DATE")
    lab.element(NOTES, "NOTES")
    for key, code in ((ECO, "eco"), (KPN, "kpn")):
        lab.element(key, code, [(1, code)], categorycomboid=BY_WARD)
        lab.element(key + 10, f"{code}_AW", [(1, code)], categorycomboid=BY_WARD_RESULT)

    samples = ["BLOOD", "URINE"]
    wards = ["ICU", "OPD"]
    sexes = ["F", "M"]
    results = []
    for category, codes in {"sample": samples, "ward": wards, "sex": sexes}.items():
        for code in codes:
            lab.option(code, category)
    for key, code in enumerate(["AMK", "AMP", "CIP", "GEN", "COL"], start=AMK):
        lab.element(
            key,
            code,
            [(4, f"class {key}")],
            groupuids=[] if key == COL else ANTIBIOTICS,
        )
        for grade in GRADES:
            results.append(f"{code}_{grade[0]}")
            lab.option(results[-1], "result", [(2, code), (3, grade)])
    lab.combo(BY_SAMPLE, samples)
    lab.combo(BY_WARD, samples, wards)
    lab.combo(BY_RESULT, samples, results)
    lab.combo(BY_WARD_RESULT, samples, wards, results)
    lab.combo(BY_WARD_SEX, samples, wards, sexes)
    return lab


def make_small_lab(folder: Path) -> Lab:
    """Build six events in February and March 2020. Only February has a period, with id 7."""
    lab = make_empty_lab(folder)
    lab.month(7, 2020, 2)
    defaults = {ORGANISM: "eco", SAMPLE: "BLOOD", WARD: "ICU"}
    lab.event(
        1, 1, "2020-02-03 08:37", defaults | {AMK: "Resistant", AMP: "Susceptible"}
    )
    lab.event(2, 1, "2020-02-29 23:59:59.999999", defaults | {AMK: "Resistant"})
    lab.event(3, 1, "2020-02-10", {ORGANISM: "eco", SAMPLE: "BLOOD", AMK: "Resistant"})
    kpn_texts = {
        ORGANISM: "kpn",
        SAMPLE: "URINE",
        WARD: "OPD",
        AMK: "",
        COL: "Resistant",
    }
    lab.event(4, 2, "2020-03-01", kpn_texts)
    lab.event(5, 1, "2020-02-11", defaults | {ORGANISM: ""})
    lab.event(6, 1, "2020-02-12", defaults | {SAMPLE: "OTHER"})
    return lab


# Extra fields in the messy dataset: a second organism field, one that is an organism, sample and
# antibiotic field at once, and more antibiotics than fit in one word of a bit mask.
_OLD_ORGANISM, _ALL_PURPOSE = 8, 9
_RARE_ANTIBIOTICS = range(20, 80)

_EDGE_CASE_ORGANISMS = ["E. coli", " ECO", "ecoo", "ec", "é𝓬o", "e𝓬o", " ", "😀"]
_EDGE_CASE_RESULTS = ["R", "Rejected", "AMK", "resistant"]
_TEXTS_BY_FIELD = {
    ORGANISM: ["eco"] * 12 + ["kpn"] * 5 + _EDGE_CASE_ORGANISMS,
    _OLD_ORGANISM: ["eco", "kpn", "\uffff", "😀"],
    _ALL_PURPOSE: ["eco", "BLOOD", "Resistant"],
    SAMPLE: ["BLOOD"] * 6
    + ["URINE"] * 3
    + ["blood ", "BLOOD\u00a0", "BLOD", "ICU", "\tBLOOD"],
    WARD: ["ICU"] * 5 + ["OPD"] * 4 + ["icu", "BLOOD", "İCU", "IPD"],
    AGE: [
        "0",
        "14",
        "15",
        "64",
        "65",
        "07",
        "100",
        "-3",
        "4\n",
        "٤٢",
        "1234567890",
        " 5",
    ],
    SEX: ["F", "M", "F", "M", "f", "X"],
    ADMITTED: [
        "2021-02-30",
        "0000-01-01",
        "2020-02-29",
        "2022-7-4",
        "2021-01-01\n",
        "1582-10-10",
    ],
    NOTES: [
        'a "quote", a comma',
        "back\\slash\\",
        " two\r\nlines\n",
        '"',
        "#",
        "x" * 30_000 + "😀",
    ],
}
_RESULTS = (
    ["Resistant"] * 7 + ["Susceptible"] * 4 + ["Intermediate"] + _EDGE_CASE_RESULTS
)


def make_messy_lab(folder: Path, seed: int) -> Lab:
    """Build random events and metadata with every data quality issue the jobs must handle."""
    lab = make_empty_lab(folder)
    rng = random.Random(seed)
    _corrupt_metadata(lab, rng)
    _add_units_and_periods(lab)
    for key in range(-20, 900):
        _add_random_event(lab, key, rng)
    _add_duplicate_events(lab, rng)
    _add_stored_values(lab, rng)
    rng.shuffle(lab.rows["trackedentitydatavalue"])
    return lab


def _corrupt_metadata(lab: Lab, rng: random.Random) -> None:
    lab.element(_OLD_ORGANISM, "organism", attributevalues=None)
    lab.element(
        _ALL_PURPOSE,
        "organism",
        uid=DEFAULTS.sample_uid,
        groupuids=[None, *ANTIBIOTICS * 2],
    )
    for key in _RARE_ANTIBIOTICS:
        class_tags = rng.sample(
            [(4, "class 11"), (4, "new"), (4, "newer"), (4, ""), (3, "x"), None], 2
        )
        lab.element(
            key,
            rng.choice([None, "", "AMK", f"X{key}"]),
            class_tags,
            groupuids=ANTIBIOTICS,
        )
    eco_tags = [(1, "eco"), (None, "E. coli"), (1, "eco"), (1, None), (1, ""), None]
    measures = {
        "eco": BY_WARD_SEX,
        "ecoXAW": BY_RESULT,
        "eco_aw": BY_SAMPLE,
        "eco_all_AW": BY_RESULT,
        "eco_old_AW": BY_SAMPLE,
        "eco_lost_AW": 999,
        "eco_new_AW": None,
        "BLOOD": None,
        None: BY_WARD,
    }
    for key, (code, combo_id) in enumerate(measures.items(), start=120):
        lab.element(
            key,
            code,
            eco_tags,
            categorycomboid=combo_id,
            name=rng.choice([None, "é", "z"]),
        )
    lab.row("dataelement", ECO_AW)["attributevalues"] = tag_list(eco_tags)

    blood = lab.options["BLOOD"]
    icu = lab.options["ICU"]
    invalid_options = [
        lab.option("URINE", "sample"),
        lab.option("", "ward"),
        lab.option(None, None, [(None, "AMP"), (3, "Resistant")]),
        lab.option(
            "_R", "result", [(2, ""), (2, "CIP"), (None, "R"), (3, "Resistant"), None]
        ),
    ]
    for combo_id in (BY_SAMPLE, BY_WARD, BY_RESULT, BY_WARD_RESULT, 999):
        lab.new_cell(combo_id, [blood, icu, lab.options["AMK_R"], 5, *invalid_options])
        lab.new_cell(combo_id, [blood, icu])
        lab.new_cell(combo_id, [])
    lab.add(
        "categorycombos_optioncombos",
        BY_WARD,
        lab.cell(BY_WARD_SEX, "BLOOD", "OPD", "F"),
    )
    lab.row("categorycombo", BY_RESULT).update(
        uid="vgZPpD2yUly", name=None, categories=[None, "a"]
    )
    del lab.rows["categoryoptioncombo"][1]
    for link_table in (
        "categorycombos_optioncombos",
        "categoryoptioncombos_categoryoptions",
    ):
        del lab.rows[link_table][40::17]
        lab.rows[link_table] += lab.rows[link_table][::5]


def _add_units_and_periods(lab: Lab) -> None:
    # Site 2 is a child of site 1, 3 leads into a cycle, 4 has an unknown parent and 5 is unknown.
    parents = {1: 10, 2: 1, 3: 30, 4: 99, 30: 31, 31: 32, 32: 30, 40: 40, 20: None}
    for unit, parent in (parents | {unit: unit + 1 for unit in range(10, 20)}).items():
        lab.add("organisationunit", unit, parent, f"Unité {unit}")
    for month in range(1, 10):
        lab.month(60 - month, 2021, month)
    lab.month(70, 2021, 2, CAMPAIGN)
    lab.month(71, 2021, 11, CAMPAIGN)
    lab.month(72, 2021, 12, period_type=99)
    lab.add("reportperiod", 5, QUARTERLY, date(2021, 1, 1), date(2021, 3, 31))
    lab.add("reportperiod", 6, YEARLY, date(2020, 7, 1), date(2021, 6, 30))
    lab.add("reportperiod", 8, MONTHLY, date(2020, 12, 15), date(2021, 1, 14))


def _add_random_event(lab: Lab, key: int, rng: random.Random) -> None:
    def maybe_null(value):
        return value if rng.random() < 0.95 else None

    # Concentrate a third of the events in one spring to produce clusters and outbreaks.
    day = rng.randrange(800, 880) if key % 3 == 0 else rng.randrange(1461)
    sampled_at = datetime(2020, 1, 1) + timedelta(
        days=day, microseconds=rng.choice([0, -1, 10**10])
    )
    entered_at = sampled_at + timedelta(
        days=rng.choice([-2, 0, 1, 30, 31, 400]), microseconds=key
    )
    patient = 999 if key % 4 == 0 else rng.randrange(150)
    site = rng.choice([1, 1, 1, 2, 3, 4, 5])
    status = rng.choice(["COMPLETED", "COMPLETED", "ACTIVE"])
    if key % 50:
        column_values = (sampled_at, site, patient, status, key % 9 == 0, entered_at)
        lab.add("programstageinstance", key, *map(maybe_null, column_values))
    if key % 41 == 0:
        return
    admissions = [
        str((sampled_at - timedelta(days=stay)).date()) for stay in (-1, 0, 2, 3, 9)
    ]
    fields = [
        ORGANISM,
        SAMPLE,
        WARD,
        AGE,
        SEX,
        ADMITTED,
        AMK,
        AMP,
        CIP,
        GEN,
        _RARE_ANTIBIOTICS[-1],
    ]
    fields += rng.sample(
        [COL, 404, *_RARE_ANTIBIOTICS, *[NOTES, _OLD_ORGANISM, _ALL_PURPOSE] * 4], 2
    )
    for field in fields:
        texts = _TEXTS_BY_FIELD.get(field, _RESULTS) + (
            admissions if field == ADMITTED else []
        )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
            updated_at = entered_at + timedelta(hours=rng.randrange(3))
            lab.value(
                key, field, maybe_null(rng.choice([*texts, ""])), maybe_null(updated_at)
            )


def _add_duplicate_events(lab: Lab, rng: random.Random) -> None:
    """Duplicate some events under new ids, adding an extra non-empty note to every fourth copy."""
    values = list(lab.rows["trackedentitydatavalue"])
    for key, event in enumerate(
        rng.choices(lab.rows["programstageinstance"][:30], k=40), 1000
    ):
        lab.add("programstageinstance", **(event | {"programstageinstanceid": key}))
        for row in values:
            if row["programstageinstanceid"] == event["programstageinstanceid"]:
                lab.value(key, row["dataelementid"], row["value"], row["lastupdated"])
        lab.value(key, NOTES, "" if key % 4 else "entered twice?")


def _add_stored_values(lab: Lab, rng: random.Random) -> None:
    cells = [
        lab.cell(BY_SAMPLE, "BLOOD"),
        lab.cell(BY_WARD, "BLOOD", "ICU"),
        lab.cell(BY_WARD_RESULT, "BLOOD", "ICU", "AMK_R"),
        lab.cell(BY_WARD_RESULT, "BLOOD", "OPD", "AMK_S"),
        lab.new_cell(
            BY_RESULT, [lab.options["_R"], lab.options["CIP_S"], lab.options["GEN_S"]]
        ),
        3,
    ]
    keys = itertools.product(
        [ECO, ECO_AW, 404], [2, 5, 8, 57, 58, 59, 70, 72], [1, 2, 3, 4, 5, 40], cells
    )
    for key in keys:
        lab.stored(
            *key,
            rng.choice([None, 0, 1, 1, 2, 7]),
            attributeoptioncomboid=rng.choice([20, 20, 21]),
            storedby=rng.choice(
                [None, "clerk", DEFAULTS.stored_by, DEFAULTS.stored_by]
            ),
            created=rng.choice([None, OLD_TIMESTAMP]),
            comment=rng.choice([None, "", "checked"]),
            followup=rng.choice([None, True, False]),
            deleted=rng.choice([None, True, False, False]),
        )
