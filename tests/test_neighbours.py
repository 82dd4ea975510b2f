"""Tests for nearest-neighbour search against a brute-force reference that uses exact arithmetic."""

from decimal import Decimal
from random import Random

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_sorted_rows
from tiercast.models import neighbours, tiling
from tiercast.models.examples import prepare_training_data
from tiercast.operators.joins import BROADCAST_SETTING

SCHEMA = "id bigint, days int, money decimal(38,7), tier int"


def classify(spark, train_rows, query_rows, **knn_options):
    training_data = prepare_training_data(
        spark.createDataFrame(train_rows, SCHEMA), "id", ["days", "money"], "tier"
    )
    predicted = neighbours.knn_classifier(training_data, **knn_options).transform(
        spark.createDataFrame(query_rows, SCHEMA)
    )
    return to_sorted_rows(predicted.select("id", "prediction", "voters", "farthest"))


def brute_force_classify(train_rows, query_rows):
    points = [(key, (days, money), tier) for key, days, money, tier in train_rows]
    return to_sorted_rows(
        (key, *brute_force.knn_predict(points, (days, money)))
        for key, days, money, _ in query_rows
    )


@pytest.fixture(scope="module")
def customers():
    """Return skewed customer rows: a third share one point, many distances tie, and one is an extreme outlier."""
    rng = Random(2)
    points = [
        (rng.randrange(12), Decimal(int(rng.lognormvariate(5, 1))) / 10)
        for _ in range(600)
    ]
    points += [(3, Decimal("10.1"))] * 300 + [(0, Decimal(6_000_000))]
    rng.shuffle(points)
    return [(key, *point, rng.randrange(3)) for key, point in enumerate(points)]


def test_exact_search_with_many_tiles_and_probes_split_across_tasks(
    spark, customers, monkeypatch
):
    monkeypatch.setattr(neighbours, "_PROBES_PER_TASK", 40)
    train_rows = customers[:700]
    assert_same_rows(
        classify(spark, train_rows, customers, tile_rows=48),
        brute_force_classify(train_rows, customers),
    )


def test_approximate_search_never_underestimates_distance_and_mostly_matches_exact(
    spark, customers
):
    train_rows = customers[:700]
    approximate = np.array(
        classify(spark, train_rows, customers, exact=False, tile_rows=200)
    )
    exact = np.array(brute_force_classify(train_rows, customers))
    assert (approximate[:, 2] == 5).all()
    assert (approximate[:, 3] >= exact[:, 3] * (1 - 1e-12)).all()
    assert np.mean(approximate[:, 1] == exact[:, 1]) >= 0.9
    assert np.mean(approximate[:, 3] <= 1.1 * exact[:, 3]) >= 0.9


def test_small_sample_gives_balanced_tiles_independent_of_partitioning(
    spark, customers
):
    df = spark.createDataFrame(customers, SCHEMA)

    def fit(num_partitions, exact):
        training_data = prepare_training_data(
            df.repartition(num_partitions), "id", ["days", "money"], "tier"
        )
        return neighbours.knn_classifier(
            training_data, exact=exact, tile_rows=40, sample_rows=64
        )

    def predict(model):
        return model.transform(df).select("id", "prediction", "voters", "farthest")

    exact_model = fit(3, exact=True)
    tile_sizes = [
        size
        for _, size in to_sorted_rows(
            exact_model.stages[0].points.groupBy("tile").count()
        )
    ]
    assert 5 <= min(tile_sizes) <= max(tile_sizes) < 80
    assert_same_rows(predict(exact_model), brute_force_classify(customers, customers))
    assert_same_rows(predict(fit(2, exact=False)), predict(fit(7, exact=False)))


def test_rejects_tile_boundaries_too_large_to_broadcast(spark, customers, configure):
    configure(BROADCAST_SETTING, 1000)
    with pytest.raises(ValueError, match="raise tile_rows"):
        classify(spark, customers, customers, tile_rows=40)


def test_fewer_training_rows_than_neighbours(spark, customers):
    assert_same_rows(
        classify(spark, customers[:2], customers[:9]),
        brute_force_classify(customers[:2], customers[:9]),
    )
    assert classify(spark, [], customers[:1]) == [(0, None, 0, None)]


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_find_k_nearest_matches_brute_force(spread):
    rng = np.random.default_rng(spread)
    points, query_points = (
        rng.integers(0, spread, (n, 3)).astype(float) for n in (2000, 300)
    )
    squared_distances = ((query_points[:, None] - points) ** 2).sum(axis=2)
    distances, indices = tiling.find_k_nearest(points, query_points, 5)
    assert (
        indices == np.argsort(squared_distances, axis=1, kind="stable")[:, :5]
    ).all()
    assert (distances == np.sort(squared_distances, axis=1)[:, :5]).all()
