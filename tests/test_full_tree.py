"""Tests that the fully grown decision tree matches MLlib's and stores all but its top levels in a table."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier

from tests.support import assert_same_rows, to_sorted_rows
from tiercast.models import full_tree
from tiercast.models.examples import prepare_training_data
from tiercast.models.stages import FEATURES_COL, build_assembler
from tiercast.models.trees import decision_tree

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def noisy(spark):
    """Return rows with tied splits and conflicting labels. Rows with id >= 2000 also have unseen feature values."""
    return spark.range(3000, numPartitions=2).selectExpr(
        "id",
        "1 + pmod(hash(id, 1), 20) * 3 + if(id < 2000, 0, id % 3) AS a",
        "1 + pmod(hash(id, 2), 30) AS b",
        "1 + a DIV 20 AS c",
        "array(0, 1, 3)[int(least(2, (a + b + pmod(hash(id, 3), 60)) DIV 50))] AS ltv_cluster",
    )


@pytest.mark.parametrize(
    ("max_depth", "branch_rows"), [(30, 50_000), (30, 400), (2, 10)]
)
def test_tree_matches_mllib_regardless_of_subtree_size(
    noisy, monkeypatch, max_depth, branch_rows
):
    monkeypatch.setattr(full_tree, "_PROBES_PER_TASK", 500)
    train_df = noisy.filter("id < 2000")
    model = decision_tree(
        prepare_training_data(train_df, "id", FEATURES),
        max_depth,
        branch_rows=branch_rows,
    )
    reference = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=64, featuresCol=FEATURES_COL, labelCol="ltv_cluster"
    )
    expected = (
        Pipeline(stages=[build_assembler(FEATURES), reference])
        .fit(train_df)
        .transform(noisy)
    )
    assert_same_rows(
        model.transform(noisy).select("id", "prediction"),
        expected.selectExpr("id", "int(prediction)"),
    )


def test_only_top_levels_are_collected_and_full_tree_is_saved(noisy, tmp_path):
    model = decision_tree(
        prepare_training_data(noisy, "id", FEATURES), branch_rows=1000
    )
    model.save(str(tmp_path / "tree"))
    loaded_model = PipelineModel.load(str(tmp_path / "tree"))
    tree = loaded_model.stages[-2]
    subtree_sizes = [
        size for (size,) in to_sorted_rows(tree.branches.selectExpr("size(child)"))
    ]
    assert 1 < len(tree.getOrDefault(tree.trunk)[0]) < sum(subtree_sizes) / 50
    assert max(subtree_sizes) < 2 * 1000
    assert_same_rows(loaded_model.transform(noisy), model.transform(noisy))
    assert loaded_model.transform(noisy.limit(0)).isEmpty()
