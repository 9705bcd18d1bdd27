"""Tests for the command-line interface."""

import pytest

from labtally.cli import JOBS, main
from labtally.sources.storage import Location
from labtally.sources.value_store import ValueStore


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    assert capsys.readouterr().out.splitlines()[::2] == list(JOBS)


def test_refresh_then_report_on_published_values(spark, lab, tmp_path):
    source = lab.write()
    target = str(tmp_path / "target")
    output = str(tmp_path / "output")
    options = ["--run-time", "2025-05-05T05:00+02:00", "--set", "stored_by=nightly"]
    options += ["--reports", "organism_by_sample"]
    main(["refresh", "--source", source, "--target", target, *options])
    values_df = ValueStore(Location(spark, target)).current().values
    audit_df = values_df.selectExpr("storedby", "string(lastupdated)").distinct()
    assert audit_df.collect() == [("nightly", "2025-05-05 03:00:00")]

    path_args = ["--source", source, "--published", target, "--output", output]
    main(["run", "published_values_labelled", *path_args])
    labeled_df = spark.read.parquet(output).select("option_names", "value")
    assert sorted(labeled_df.collect()) == [("BLOOD", 3), ("URINE", 1)]


def test_passes_parameters_to_job(spark, lab, tmp_path):
    output = str(tmp_path / "output")
    main(
        [
            "run",
            "audit_sample",
            "--source",
            lab.write(),
            "--param",
            "size=2",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 3


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--set", "colour=red"], "unknown settings"),
        (["--param", "colour=red"], "has no parameter colour"),
        ([], "table programstageinstance cannot be read"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "audit_sample", "--source", str(tmp_path), *options])
    assert exc_info.value.code == 1
    assert complaint in capsys.readouterr().err
