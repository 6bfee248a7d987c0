"""Test sketches and models against brute force and holdout data, since they have no SQL reference."""

import bisect
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import mode, trunc

from tariffmill import schemas
from tariffmill.models.bands import fit_bands
from tariffmill.models.strata import compute_holdout_accuracy, predict_strata
from tariffmill.plans import models, reports
from tariffmill.sources.dataset import Dataset
from tests import examples
from tests.support import frame, rows_of


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request, spark):
    return Dataset(spark, request.getfixturevalue(request.param))


def group_values_by_key(df, key_column: str, value_column: str) -> dict:
    groups = defaultdict(list)
    for key, value in rows_of(df, key_column, value_column):
        groups[key].append(value)
    return groups


def squared_distance(values) -> float:
    return np.var(np.log(values)) * len(values)


def make_facts_df(spark, consumption_by_sector: dict[int, list[float]]):
    facts = [
        ("id", 2024, sector, None, value)
        for sector in consumption_by_sector
        for value in consumption_by_sector[sector]
    ]
    return frame(spark, facts, schemas.FACT)


def test_approx_quantiles_are_observed_charges_within_rank_error_bound(data):
    charges = group_values_by_key(data.facts(), "sector_id", "calculated_rate")
    charges[None] = sorted(itertools.chain(*charges.values()))
    quantiles = rows_of(reports.approx_charge_quantiles(data.spark, data.path))
    assert Counter(row[:2] for row in quantiles) == Counter(
        itertools.product(charges, [1, 25, 50, 75, 95, 99])
    )
    for sector, percentile, count, charge in quantiles:
        min_rank = bisect.bisect_left(charges[sector], charge) + 1
        max_rank = bisect.bisect_right(charges[sector], charge)
        tolerance = 0.001 * count + 1
        assert count == len(charges[sector]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance
    assert all(
        prev[3] <= curr[3]
        for prev, curr in itertools.pairwise(quantiles)
        if prev[0] == curr[0]
    )


def test_approx_distinct_id_counts_are_within_five_percent(data):
    ids_by_month = group_values_by_key(
        data.consumptions().withColumn("month", trunc("received_at", "month")),
        "month",
        "id",
    )
    estimates = rows_of(reports.approx_distinct_ids(data.spark, data.path))
    seen_ids = set()
    assert [row[0] for row in estimates] == list(ids_by_month)
    for month, record_count, monthly_distinct, cumulative_distinct in estimates:
        ids = [id for id in ids_by_month[month] if id is not None]
        seen_ids.update(ids)
        assert record_count == len(ids)
        assert (monthly_distinct, cumulative_distinct) == pytest.approx(
            (len(set(ids)), len(seen_ids)), rel=0.05, abs=2
        )


def test_bands_are_disjoint_ranges_that_cluster_all_facts_near_centroids(data):
    consumption_by_sector = group_values_by_key(
        data.facts().filter("consumption > 0"), "sector_id", "consumption"
    )
    band_rows = rows_of(models.consumption_bands(data.spark, data.path))
    assert [row[:2] for row in band_rows] == list(
        itertools.product(consumption_by_sector, [1, 2, 3, 4])
    )
    for sector, values in consumption_by_sector.items():
        bands = [row[2:] for row in band_rows if row[0] == sector]
        clusters = [
            [value for value in values if low <= value <= high]
            for _, low, high, _ in bands
        ]
        centroids = np.array([np.log(cluster).mean() for cluster in clusters])
        assert list(itertools.chain(*clusters)) == values
        assert [band[:3] for band in bands] == [
            (len(cluster), cluster[0], cluster[-1]) for cluster in clusters
        ]
        assert [band[3] for band in bands] == pytest.approx(np.exp(centroids))
        nearest_centroid = np.abs(np.log(values)[:, None] - centroids).argmin(axis=1)
        assert (
            np.mean(nearest_centroid == np.repeat(range(4), list(map(len, clusters))))
            >= 0.99
        )
        assert sum(map(squared_distance, clusters)) <= 0.3 * squared_distance(values)


def test_band_splits_are_optimal_even_for_nearly_equal_values(spark):
    rng = random.Random(2)
    consumption_by_sector = {
        1: sorted(rng.lognormvariate(10, 3) for _ in range(25)),
        2: [1000.0 + step / 1e4 for step in (0, 1, 20, 21, 22, 50, 51, 90)],
        3: [1e-300, *[5.0] * 30, 5.0000001, 1e300],
        4: [1.0, 2.0, 2.0, 3.0, 0.0, -4.0, None],
    }
    bounds_by_sector = group_values_by_key(
        fit_bands(make_facts_df(spark, consumption_by_sector)),
        "sector_id",
        "consumption_min",
    )
    assert list(bounds_by_sector) == [1, 2, 3]
    for sector, lower_bounds in bounds_by_sector.items():
        values = consumption_by_sector[sector]
        split_points = [i for i in range(1, len(values)) if values[i - 1] < values[i]]
        candidate_splits = itertools.combinations(split_points, 3)
        _, best_splits = min(
            (sum(map(squared_distance, np.split(values, splits))), splits)
            for splits in candidate_splits
        )
        assert lower_bounds == [values[i] for i in (0, *best_splits)]


def test_stratum_predictions_beat_majority_class_baseline(spark, sample_data):
    residential_df = (
        Dataset(spark, sample_data)
        .consumptions()
        .filter("trim(destino) = 'Residencial' AND consumo > 0")
    )
    train_df = residential_df.filter("estrato BETWEEN 1 AND 6 AND line_no % 5 != 0")
    (majority_class,) = train_df.agg(mode("estrato")).first()
    predictions_df = models.predict_missing_stratum(spark, sample_data)
    columns = ["file_no", "line_no", "estrato"]
    assert rows_of(predictions_df, *columns) == rows_of(
        residential_df.exceptAll(train_df), *columns
    )

    holdout_rows = rows_of(
        predictions_df.filter("use_case = 'test'"), "estrato", "predicted_stratum"
    )
    accuracy = np.mean([actual == predicted for actual, predicted in holdout_rows])
    assert (
        accuracy
        >= np.mean([actual == majority_class for actual, _ in holdout_rows]) + 0.15
    )

    actual, predicted = (Counter(labels) for labels in zip(*holdout_rows))
    metrics = rows_of(
        compute_holdout_accuracy(predictions_df),
        "stratum",
        "test_rows",
        "predicted_rows",
        "right_rows",
    )
    assert metrics == [
        (n, actual[n], predicted[n], holdout_rows.count((n, n))) for n in range(1, 7)
    ]


def test_holdout_labels_do_not_leak_into_training(spark):
    def make_residential_row(line_no, stratum, log_consumption, year=2024):
        return (
            "id",
            year,
            " Residencial",
            stratum,
            math.exp(log_consumption),
            1,
            line_no,
        )

    train_rows = [
        make_residential_row(line, 2 + 3 * (line % 2), 10 + 4 * (line % 2) + line / 100)
        for line in range(1, 40)
        if line % 5
    ]
    mislabelled_holdout = [make_residential_row(5 * i, 6, 10) for i in range(100)]
    unlabelled = [
        make_residential_row(1001, None, 10, year=None),
        make_residential_row(1002, 9, 14, year=2205),
    ]
    predictions_df = predict_strata(
        examples.records(spark, *train_rows, *mislabelled_holdout, *unlabelled)
    )
    assert set(rows_of(predictions_df, "estrato", "use_case", "predicted_stratum")) == {
        (6, "test", 2),
        (None, "fill", 2),
        (9, "fill", 5),
    }
    assert (
        rows_of(
            predict_strata(examples.records(spark, *unlabelled)), "predicted_stratum"
        )
        == [(None,)] * 2
    )
