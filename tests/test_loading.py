"""Tests that exported data round-trips and invalid records are quarantined with a reason.

The malformed lines and documents are synthetic.
"""

import gzip
import json
from datetime import UTC, datetime

import pytest

from labtally import PublishRefused, publishing
from labtally.sources.storage import Location
from labtally.sources.value_store import ValueStore
from labtally.trials import RUN_TIME
from tests.comparing import assert_rows
from tests.labs import ECO, KPN, OLD_TIMESTAMP

MOMENT = datetime(2020, 1, 31, 23, 59, 59)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\\N",
    "\\",
    "\\\\t",
    "\\s",
    "a\tb\r\nc\r",
    "\"é😀'",
    "\0\b\v\f\u2028",
    None,
]


class TestImport:
    FIGURE = {
        "element_uid": f"u{ECO}",
        "cell_uid": "u1000",
        "attribute_uid": "default",
        "value": 1,
    }

    @pytest.fixture
    def lab(self, lab):
        lab.add("categoryoptioncombo", 20, "default", "default")
        lab.add("organisationunit", 1, None, "site")
        return lab

    @staticmethod
    def take_in(spark, lab, folder, documents_path, run_time=RUN_TIME, **options):
        target = str(folder / "target")
        return publishing.import_value_sets(
            spark,
            lab.write(),
            target,
            documents=str(documents_path),
            run_time=run_time,
            **options,
        )

    def document(self, *overrides: dict, site=1, period="202002") -> str:
        data_values = [self.FIGURE | override for override in overrides]
        return json.dumps({"sourceid": site, "period": period, "figures": data_values})

    def test_round_trip_preserves_values_and_maps_to_target_ids(
        self, spark, lab, tmp_path
    ):
        lab.month(30, 2020, 9)
        timestamp = datetime(2021, 3, 14, 5, 30, 0, 7, UTC)
        null_fields = dict.fromkeys(
            ["storedby", "lastupdated", "comment", "followup", "deleted"]
        )
        populated_fields = {
            "lastupdated": timestamp,
            "comment": '"é\n\\',
            "followup": True,
            "deleted": False,
        }
        exported = [
            lab.stored(ECO, 7, 1, 1000, None, **null_fields),
            lab.stored(ECO, 30, 1, 1000, 4, **populated_fields),
        ]
        publishing.export_value_sets(spark, lab.write(), str(tmp_path / "export"))

        lab.rows["datavalue"], lab.rows["reportperiod"] = (
            [],
            lab.rows["reportperiod"][:1],
        )
        lab.row("dataelement", ECO)["dataelementid"] = 555
        lab.stored(555, 7, 1, 1000, 9, comment="replaced", followup=True)
        unaffected_row = null_fields | lab.stored(KPN, 7, 1, 1000, 9)
        expected = [
            unaffected_row,
            exported[0] | {"dataelementid": 555, "created": OLD_TIMESTAMP},
            exported[1] | {"dataelementid": 555, "created": RUN_TIME, "periodid": 8},
        ]
        for run_time in (RUN_TIME, None):
            values = self.take_in(
                spark, lab, tmp_path, tmp_path / "export/value_sets", run_time
            )
            assert (
                values.orderBy("dataelementid", "periodid").toArrow().to_pylist()
                == expected
            )
        assert (
            ValueStore(Location(spark, str(tmp_path / "target")))
            .current()
            .periods.count()
            == 2
        )

    def test_quarantines_invalid_records_without_creating_periods(
        self, spark, lab, tmp_path
    ):
        lab.element(900, "twin", uid=f"u{KPN}")
        lab.add("categoryoptioncombo", 21, "u1001", "twin")
        new_period_doc = self.document({}, {"cell_uid": "u1002"}, period="203001")
        malformed_lines = [
            new_period_doc[:-30],
            new_period_doc.replace(": 1}]", ': "many"}]'),
            "{}",
            "[1]",
            "?",
        ]
        overrides_by_reason = {
            "unknown_element": {"element_uid": f"U{ECO}"},
            "ambiguous_element": {"element_uid": f"u{KPN}"},
            "unknown_cell": {"cell_uid": None},
            "ambiguous_cell": {"cell_uid": "u1001"},
            "unknown_attribute": {"attribute_uid": ""},
            "ambiguous_attribute": {"attribute_uid": "u1001"},
        }
        lines = [
            self.document({}, *overrides_by_reason.values()),
            self.document({}, site=2, period="203002"),
            self.document({}, period="203013"),
            *[self.document(), "", *malformed_lines],
        ]
        (tmp_path / "sets.json").write_text("\n".join(lines))
        quarantine = str(tmp_path / "quarantine")
        values = self.take_in(
            spark, lab, tmp_path, tmp_path / "sets.json", quarantine=quarantine
        )
        assert_rows(values.select("dataelementid", "periodid", "value"), (ECO, 7, 1))
        assert (
            ValueStore(Location(spark, str(tmp_path / "target")))
            .current()
            .periods.count()
            == 1
        )
        assert_rows(
            spark.read.parquet(quarantine).select("reason", "line"),
            *(
                (reason, None)
                for reason in [*overrides_by_reason, "unknown_site", "bad_period"]
            ),
            *(("unreadable", line) for line in malformed_lines),
        )

    def test_rejects_duplicate_key_before_writing(self, spark, lab, tmp_path):
        (tmp_path / "sets.json").write_text(self.document({}, {"value": 2}))
        with pytest.raises(PublishRefused, match="imported key .* is doubled"):
            self.take_in(spark, lab, tmp_path, tmp_path / "sets.json")
        assert not (tmp_path / "target").exists()
