"""Tests for loading from folders, catalogs and link tables, and writing to shared storage."""

import random
from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from labtally import (
    LabTables,
    LabTallyError,
    SourceError,
    explore,
    publishing,
    quality,
    reports,
)
from labtally.session import overridden
from labtally.sources.csv_files import read_csv, write_csv
from labtally.sources.linked import load_linked_tables
from labtally.sources.schemas import SCHEMAS
from labtally.sources.storage import (
    Location,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.comparing import assert_matches_statement
from tests.labs import AGE


def test_matching_schemas_are_validated_without_a_spark_job(spark, lab, tmp_path):
    tables = LabTables.from_folder(spark, lab.write())
    tables.elements.write.parquet(str(tmp_path / "dataelement.parquet"))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    latest_job_id = max(get_job_ids())
    assert tables.values.schema == SCHEMAS["trackedentitydatavalue"]
    assert (
        LabTables.from_folder(spark, str(tmp_path)).elements.schema
        == SCHEMAS["dataelement"]
    )
    assert max(get_job_ids()) == latest_job_id


def test_overlapping_overrides_restore_the_original_setting(spark):
    key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(key)
    with ExitStack() as stack:
        with overridden(spark, {key: "3"}):
            stack.enter_context(overridden(spark, {key: "3"}))
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == original


def test_narrow_ids_are_widened_and_extra_columns_dropped(spark, tmp_path):
    source_df = spark.sql("SELECT 'x' AS extra, 'Monthly' AS name, 3S AS periodtypeid")
    source_df.write.parquet(str(tmp_path / "periodtype.parquet"))
    spark.sql(f"CREATE DATABASE narrow LOCATION '{tmp_path}/catalog'")
    source_df.write.saveAsTable("narrow.periodtype")
    for tables in (
        LabTables.from_folder(spark, str(tmp_path)),
        LabTables.from_folder(spark, str(tmp_path), verify=False),
        LabTables.from_catalog(spark, "narrow"),
    ):
        assert tables.period_types.dtypes == [
            ("periodtypeid", "bigint"),
            ("name", "string"),
        ]
        assert tables.period_types.collect() == [(3, "Monthly")]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("1 AS periodtypeid", "periodtype has no column name"),
        ("'1' AS periodtypeid, 'Monthly' AS name", "periodtype.periodtypeid is string"),
        (
            "1.5 AS periodtypeid, 'Monthly' AS name",
            "periodtype.periodtypeid is decimal",
        ),
    ],
)
def test_schema_mismatch_error_names_the_column(spark, columns, complaint):
    tables = LabTables.from_frames(
        spark, {"periodtype": spark.sql(f"SELECT {columns}")}
    )
    with pytest.raises(SourceError, match=complaint):
        tables.table("periodtype")


def test_publishing_validates_source_schema(spark, lab):
    folder = Path(lab.write())
    stored_table = pq.read_table(folder / "datavalue.parquet")
    pq.write_table(stored_table.drop_columns("comment"), folder / "datavalue.parquet")
    with pytest.raises(SourceError, match="datavalue has no column comment"):
        publishing.publish_organism_by_sample(spark, str(folder))


def test_report_raises_on_missing_column_instead_of_returning_no_counts(spark, lab):
    path = Path(lab.write()) / "trackedentitydatavalue.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"value": "text"}), path)
    with pytest.raises(SourceError, match="trackedentitydatavalue has no column value"):
        reports.susceptibility_by_sample_ward(spark, str(path.parent))


def test_tz_aware_timestamps_are_read_unconverted_from_files_and_rejected_in_dataframes(
    spark, set_conf, lab, tmp_path
):
    events_df = LabTables.from_folder(spark, lab.write()).events.filter(
        "programstageinstanceid = 4"
    )
    tz_aware_df = events_df.withColumn(
        "executiondate", F.col("executiondate").cast("timestamp")
    )
    tz_aware_df.write.parquet(str(tmp_path / "programstageinstance.parquet"))
    set_conf("spark.sql.session.timeZone", "America/Havana")
    (event,) = LabTables.from_folder(spark, str(tmp_path)).events.collect()
    assert event.executiondate == datetime(2020, 3, 1)
    with pytest.raises(SourceError, match="executiondate is timestamp,"):
        LabTables.from_frames(spark, {"programstageinstance": tz_aware_df}).table(
            "programstageinstance"
        )


def test_missing_table_error_names_the_table(spark, tmp_path):
    for source in (
        str(tmp_path),
        LabTables.from_catalog(spark, "default"),
        LabTables.from_frames(spark, {}),
    ):
        with pytest.raises(SourceError, match="table programstageinstance"):
            quality.load_source_tables(spark, source)


def normalize_to_link_tables(tables: LabTables) -> dict:
    """Normalize array columns into link tables and drop the optional columns."""

    def explode_attributes(df, key):
        exploded_df = df.select(key, F.inline("attributevalues")).fillna(
            -1, "attributeid"
        )
        return exploded_df.withColumn(
            "attributevalueid", F.xxhash64("attributeid", "value")
        )

    def explode_categories(df, key):
        exploded_df = df.select(key, F.explode("categories").alias("name"))
        return exploded_df.select(key, F.length("name").alias("categoryid"))

    element_attrs_df = explode_attributes(tables.elements, "dataelementid")
    option_attrs_df = explode_attributes(tables.options, "categoryoptionid")
    all_attrs_df = element_attrs_df.drop("dataelementid").union(
        option_attrs_df.drop("categoryoptionid")
    )
    members_df = tables.elements.select(
        "dataelementid", F.explode("groupuids").alias("uid")
    )
    members_df = members_df.withColumn("dataelementgroupid", F.xxhash64("uid"))
    return {name: tables.table(name) for name in SCHEMAS} | {
        "programstageinstance": tables.events.drop("status", "deleted", "created"),
        "trackedentitydatavalue": tables.values.drop("lastupdated"),
        "period": tables.periods,
        "dataelement": tables.elements.drop(
            "groupuids", "attributevalues", "valuetype"
        ),
        "dataelementgroup": members_df.drop("dataelementid").distinct(),
        "dataelementgroupmembers": members_df.drop("uid"),
        "attribute": all_attrs_df.select("attributeid")
        .filter("attributeid > 0")
        .distinct(),
        "attributevalue": all_attrs_df.distinct(),
        "dataelementattributevalues": element_attrs_df.drop("attributeid", "value"),
        "dataelementcategoryoption": tables.options.drop(
            "categories", "attributevalues"
        ),
        "dataelementcategoryoptionattributevalues": option_attrs_df.drop(
            "attributeid", "value"
        ),
        "categories_categoryoptions": explode_categories(
            tables.options, "categoryoptionid"
        ),
        "categorycombo": tables.combos.drop("categories"),
        "categorycombos_categories": explode_categories(
            tables.combos, "categorycomboid"
        ),
    }


def test_link_tables_produce_the_same_report(spark, messy_tables):
    normalized = normalize_to_link_tables(LabTables.from_folder(spark, messy_tables))
    tables = load_linked_tables(
        spark, normalized.get, category_names={len("ward"): "ward"}
    )
    report_df = reports.susceptibility_by_sample_ward(spark, tables)
    assert_matches_statement(report_df, messy_tables, "susceptibility_by_sample_ward")
    categories = dict(tables.options.select("code", "categories").collect())
    assert (categories["ICU"], categories["F"]) == (["ward"], ["3"])


def test_job_errors_name_the_missing_optional_column(spark, lab):
    normalized = normalize_to_link_tables(LabTables.from_folder(spark, lab.write()))
    tables = load_linked_tables(spark, lambda name: materialize(normalized[name], name))
    with pytest.raises(AnalysisException, match="`created`"):
        publishing.incremental_refresh(spark, tables, since=datetime(2020, 1, 1))
    with pytest.raises(AnalysisException, match="`status`"):
        reports.completed_event_counts(spark, tables)


def test_csv_round_trip_preserves_strings_and_microseconds(spark, tmp_path):
    # Synthetic strings that exercise quoting, escaping and encoding edge cases.
    fragments = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "😀",
        "a",
    ]
    rng = random.Random(1)
    texts = [
        None,
        *fragments,
        *("".join(rng.choices(fragments, k=size)) for size in [2, 3, 9] * 300),
    ]
    rows = [
        (key, datetime(2020, 3, 8, 2, 30, 0, key), text, text)
        for key, text in enumerate(texts)
    ]
    schema = "key int, taken timestamp_ntz, inner string, last string"
    folder = Location(spark, str(tmp_path / "csv"))
    write_csv(spark.createDataFrame(rows, schema), folder)
    assert sorted(map(tuple, read_csv(folder, schema).collect())) == rows


def test_extract_is_partitioned_by_month_with_default_for_null_dates(
    spark, lab, tmp_path
):
    lab.row("programstageinstance", 1)["executiondate"] = None
    explore.event_values(spark, lab.write(), str(tmp_path / "extract"))
    assert sorted(
        folder.name for folder in (tmp_path / "extract").glob("period=*")
    ) == [
        "period=202002",
        "period=202003",
        "period=__HIVE_DEFAULT_PARTITION__",
    ]


def test_validation_splits_accepted_and_quarantined_rows(spark, lab, tmp_path):
    lab.value(1, AGE, "forty")
    quality.validate_values(spark, lab.write(), str(tmp_path / "split"))
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / "split" / partition))
        for partition in ("outcome=accepted/verdict=ok", "outcome=quarantine")
    )
    assert sorted(row.verdict for row in quarantined_df.collect()) == [
        "bad_integer",
        "blank",
        "blank",
    ]
    assert accepted_df.columns == SCHEMAS["trackedentitydatavalue"].names
    assert accepted_df.count() == len(lab.rows["trackedentitydatavalue"]) - 3


def test_existing_target_is_not_overwritten(spark, lab, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        explore.export_line_list(spark, lab.write(), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        get_shared_folder(spark).uri.removeprefix("file:") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "test")
    names_before = get_shared_folder(spark).names()
    with scratch_scope():
        assert materialize(outer_df, "test").count() == 3
    assert get_shared_folder(spark).names() == names_before and outer_df.count() == 3


def test_shared_folder_does_not_fall_back_to_local_disk_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LabTallyError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
