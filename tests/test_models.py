"""Tests for model output rows, accuracy on held-out data, and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from labtally import LabTables, models
from labtally.statements import load_statement
from tests.comparing import run_sql
from tests.labs import AMK

RESULT_KEY = ["programstageinstanceid", "organism", "antibioticid"]


@pytest.fixture(params=["messy_tables", "medium_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_reference_results(folder: str, statement_name: str) -> pd.DataFrame:
    results = run_sql(folder, load_statement(statement_name)).to_pandas()
    return results.rename(columns={"event": "programstageinstanceid"})


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def with_flipped_results(spark, folder: str, condition: str) -> LabTables:
    """Return the tables with Resistant and Susceptible swapped in results matching `condition`."""
    tables = LabTables.from_folder(spark, folder)
    flip_expr = (
        "decode(value, 'Resistant', 'Susceptible', 'Susceptible', 'Resistant', value)"
    )
    joined_df = tables.values.join(tables.events, "programstageinstanceid", "left")
    predicate = f"dataelementid >= {AMK} AND {condition}"
    values_df = joined_df.withColumn(
        "value", F.expr(f"if({predicate}, {flip_expr}, value)")
    )
    return tables.replace(values=values_df.select(*tables.values.columns))


def assert_same_estimates(left_df, right_df, key, column):
    left, right = (
        df.toPandas().set_index(key)[column].sort_index() for df in (left_df, right_df)
    )
    assert len(left) > 0
    pd.testing.assert_series_equal(left, right, rtol=1e-9)


def test_prediction(spark, folder, medium_tables):
    results = (
        load_reference_results(folder, "isolate_results")
        .set_index(RESULT_KEY)
        .sort_index()
    )
    scored = (
        models.predict_resistance(spark, folder)
        .toPandas()
        .set_index(RESULT_KEY)
        .sort_index()
    )
    assert scored.resistant.equals(results[results.year >= 2023].grade == 2)
    assert scored.probability.between(0, 1, inclusive="neither").all()
    if folder == medium_tables:
        base_rate = (results[results.year < 2023].grade == 2).mean()
        baseline_loss = log_loss(scored.resistant, base_rate)
        assert log_loss(scored.resistant, scored.probability) < 0.92 * baseline_loss


def test_prediction_does_not_leak_holdout_labels(spark, messy_tables):
    flipped = with_flipped_results(spark, messy_tables, "year(executiondate) >= 2023")
    predictions = (
        models.predict_resistance(spark, source) for source in (messy_tables, flipped)
    )
    assert_same_estimates(*predictions, RESULT_KEY, "probability")


def test_prediction_defaults_to_one_half_without_training_data(spark, lab):
    scored_df = models.predict_resistance(spark, lab.write(), from_year=2020)
    assert [row.probability for row in scored_df.collect()] == [0.5] * 4


def test_imputation(spark, folder, medium_tables):
    results = load_reference_results(folder, "isolate_results").assign(
        resistant=lambda df: df.grade == 2
    )
    is_holdout = (results.programstageinstanceid + results.antibioticid) % 10 == 0
    train = results[~is_holdout]
    pair_stats = train.groupby(["organism", "antibioticid"]).resistant.agg(
        ["sum", "count"]
    )
    expected = (
        train[RESULT_KEY[:2]]
        .drop_duplicates()
        .merge(pair_stats[pair_stats["count"] >= 30].reset_index())
        .set_index(RESULT_KEY)
    )
    expected = expected[
        ~expected.index.isin(train.set_index(RESULT_KEY).index)
    ].sort_index()

    actual = models.impute_untested_results(spark, folder).toArrow().to_pandas()
    actual = actual.set_index(RESULT_KEY).sort_index()
    assert actual.index.equals(expected.index)
    assert actual.probability.between(0, 1, inclusive="neither").all()
    holdout = expected.join(
        results[is_holdout].set_index(RESULT_KEY).resistant, how="inner"
    )
    scored = actual.dropna(subset="hidden_resistant")
    assert scored.hidden_resistant.astype(bool).equals(holdout.resistant)
    if folder == medium_tables:
        baseline_loss = log_loss(
            holdout.resistant, (holdout["sum"] + 1) / (holdout["count"] + 2)
        )
        assert log_loss(holdout.resistant, scored.probability) < 0.85 * baseline_loss


def test_imputation_does_not_leak_holdout_labels(spark, messy_tables):
    holdout_condition = "(programstageinstanceid + dataelementid) % 10 = 0"
    flipped = with_flipped_results(spark, messy_tables, holdout_condition)
    imputed = (
        models.impute_untested_results(spark, source)
        for source in (messy_tables, flipped)
    )
    assert_same_estimates(*imputed, RESULT_KEY, "probability")


def test_imputation_holdout_can_be_disabled(spark, messy_tables):
    imputed_df = models.impute_untested_results(spark, messy_tables, hide_one_in=None)
    assert imputed_df.select("hidden_resistant").distinct().collect() == [(None,)]


@pytest.mark.parametrize(
    "folder", ["messy_tables", "tiny_tables", "medium_tables"], indirect=True
)
def test_phenotypes(spark, folder, messy_tables):
    grades = load_reference_results(folder, "worst_results")
    scores = (
        grades.set_index(["programstageinstanceid", "antibioticid"]).grade.unstack() / 2
    )
    vectors = scores.fillna(scores.mean())
    actual = models.resistance_phenotypes(spark, folder).toPandas()
    actual = actual.set_index("programstageinstanceid").sort_index()

    assert actual.index.equals(vectors.index)
    assert (actual.tested == scores.count(axis=1)).all()
    assert set(actual.phenotype) == set(range(8))
    centroids = vectors.groupby(actual.phenotype).mean().to_numpy()
    distances = ((vectors.to_numpy()[:, None, :] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.phenotype]
    np.testing.assert_allclose(actual.squared_distance, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    if folder != messy_tables:
        assert (
            assigned_distances.sum()
            <= 0.75 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
        )


def test_phenotypes_with_fewer_patterns_than_clusters(spark, lab):
    lab.value(5, AMK, "Susceptible")
    actual = {
        row[0]: row
        for row in models.resistance_phenotypes(spark, lab.write()).collect()
    }
    assert (
        actual[1].phenotype
        == actual[2].phenotype
        == actual[3].phenotype
        != actual[5].phenotype
    )
    assert [row.squared_distance for row in actual.values()] == pytest.approx([0] * 4)


def test_forecast(spark, folder, medium_tables):
    isolates = load_reference_results(folder, "isolates")
    history = (
        isolates[isolates.year.between(2020, 2022)]
        .groupby(["sourceid", "organism"])
        .size()
    )
    counts = isolates.groupby(["sourceid", "organism", "startdate"]).size().to_dict()
    forecasts = models.forecast_organism_counts(spark, folder).toPandas()

    month_counts = forecasts.groupby(["sourceid", "organism"]).startdate.nunique()
    assert month_counts.to_dict() == dict.fromkeys(history[history >= 12].index, 12)
    assert len(forecasts) == 12 * len(month_counts)
    for site, organism, month, actual, last_year, forecast in forecasts.itertuples(
        index=False
    ):
        assert actual == counts.get((site, organism, month), 0)
        assert last_year == counts.get((site, organism, month.replace(year=2022)), 0)
        assert 0 <= forecast < np.inf
    if folder == medium_tables:
        errors = (
            forecasts[["forecast", "last_year"]]
            .sub(forecasts.actual, axis=0)
            .pow(2)
            .sum()
        )
        assert errors.forecast < 0.75 * errors.last_year


def test_forecast_uses_only_training_years(spark, tiny_tables):
    tables = LabTables.from_folder(spark, tiny_tables)
    history = tables.replace(
        events=tables.events.where("year(executiondate) BETWEEN 2020 AND 2022")
    )
    forecasts = (
        models.forecast_organism_counts(spark, source) for source in (tables, history)
    )
    assert_same_estimates(*forecasts, ["sourceid", "organism", "startdate"], "forecast")
