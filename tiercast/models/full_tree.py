"""A distributed, fully grown decision tree based on PLANET (Panda et al., 2009).

An unpruned tree has about as many nodes as training rows, too many to hold on the driver. Only the *trunk*
(nodes with too many rows for one task) is split level by level, using histograms aggregated by Spark. Each node
below it is grown into a *branch* (a subtree) within a single task, and branches are stored in a DataFrame. At
prediction time, rows are routed through the trunk and shuffled to their branch. The fitted tree is the same
regardless of where the trunk ends.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.models import gini, tiling
from tiercast.operators.joins import broadcast_if_small
from tiercast.runtime import (
    materialise,
    register_modules_by_value,
    repartition_by_group,
)

register_modules_by_value(__name__, gini.__name__, tiling.__name__)

_BRANCH = "branch bigint, axis array<bigint>, cut array<double>, child array<bigint>, tier array<bigint>"
_SPLIT = "branch bigint, axis bigint, last_bin bigint, gain double, tier bigint, sizes array<bigint>"
_PROBES_PER_TASK = 200_000


def fit_tree(
    binned_df: DataFrame,
    columns: Sequence[str],
    tiers: Sequence[int],
    max_depth: int,
    branch_rows: int,
) -> "FullTree":
    """Fit a tree on materialised bin indices, ``label`` and ``weight``, with at most ``branch_rows`` rows per task."""
    thresholds = _compute_split_thresholds(binned_df, columns)
    points_df = binned_df.select(F.array(*columns).alias("point"), "label", "weight")
    trunk, depths, leaf_tiers = _build_tiling([0], [0.0], [0]), {0: 0}, {}
    oversized_nodes = [0] if binned_df.count() > branch_rows else []
    while oversized_nodes:
        splits = []
        for split in _find_best_splits(
            _assign_branches(points_df, trunk).filter(
                F.col("branch").isin(oversized_nodes)
            ),
            tiers,
        ).collect():
            if split.gain > 0 and depths[split.branch] < max_depth:
                splits.append(split)
            else:
                leaf_tiers[split.branch] = split.tier
        trunk = trunk.grafted(
            {
                row.branch: _build_tiling(
                    [row.axis, 0, 0],
                    [thresholds[row.axis, row.last_bin], 0, 0],
                    [1, 0, 0],
                )
                for row in splits
            }
        )
        oversized_nodes = []
        for split in splits:
            for child, size in enumerate(split.sizes, int(trunk.child[split.branch])):
                depths[child] = depths[split.branch] + 1
                if size > branch_rows:
                    oversized_nodes.append(child)

    def grow_branch(group: pa.Table) -> pa.Table:
        remaining_depth = max_depth - depths[group["branch"][0].as_py()]
        axis, last_bin, child, majority_class = gini.grow(
            tiling.to_matrix(group["point"]),
            _weighted_class_counts(group, tiers),
            remaining_depth,
        )
        node_arrays = {
            "axis": axis,
            "cut": thresholds[axis, last_bin],
            "child": child,
            "tier": np.array(tiers)[majority_class],
        }
        return pa.table(
            {
                "branch": group["branch"][:1],
                **{name: [values] for name, values in node_arrays.items()},
            }
        )

    branch_points_df = _assign_branches(points_df, trunk).filter(
        ~F.col("branch").isin(list(leaf_tiers))
    )
    branches_df = (
        repartition_by_group(branch_points_df, ["branch"])
        .groupBy("branch")
        .applyInArrow(grow_branch, _BRANCH)
    )
    if leaf_tiers:
        leaf_branches = [
            (branch, [0], [0.0], [0], [tier]) for branch, tier in leaf_tiers.items()
        ]
        branches_df = branches_df.unionByName(
            binned_df.sparkSession.createDataFrame(leaf_branches, _BRANCH)
        )
    return FullTree(materialise(branches_df))._set(
        inputCols=list(columns), trunk=[values.tolist() for values in trunk]
    )


class FullTree(Transformer, HasInputCols, MLReadable, MLWritable):
    """A fitted tree, stored as a trunk and a DataFrame with one row per branch. Outputs predictions as ``_tier``."""

    trunk = Param(
        Params._dummy(),
        "trunk",
        "the axes, cuts and children of the trunk's nodes",
        TypeConverters.toList,
    )

    def __init__(self, branches: DataFrame | None = None):
        super().__init__()
        self.branches = branches

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed_df = materialise(
            dataset.withColumn("_probe", F.monotonically_increasing_id())
        )
        points_df = indexed_df.select(
            "_probe", F.array(*self.getInputCols()).alias("point")
        )
        routed_df = materialise(
            _assign_branches(points_df, _build_tiling(*self.getOrDefault(self.trunk)))
        )
        salt_counts_df = routed_df.groupBy("branch").agg(
            F.expr(f"ceil(count(*) / {_PROBES_PER_TASK}) AS shares")
        )
        salt_counts_df = broadcast_if_small(materialise(salt_counts_df))
        salted_df = routed_df.join(salt_counts_df, "branch").withColumn(
            "share", F.expr("pmod(xxhash64(_probe), shares)")
        )
        replicated_branches_df = self.branches.join(
            salt_counts_df, "branch"
        ).withColumn("share", F.expr("explode(sequence(0L, shares - 1))"))
        cogrouped = salted_df.groupBy("branch", "share").cogroup(
            replicated_branches_df.groupBy("branch", "share")
        )
        return indexed_df.join(
            cogrouped.applyInArrow(_predict, "_probe bigint, _tier int"),
            "_probe",
            "left",
        ).drop("_probe")

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.branches.write.parquet(f"{path}/branches")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> FullTree:
        model = super().load(path)
        model.branches = self.sparkSession.read.schema(_BRANCH).parquet(
            f"{path}/branches"
        )
        return model


def _compute_split_thresholds(
    binned_df: DataFrame, columns: Sequence[str]
) -> np.ndarray:
    """Return split thresholds indexed by axis and bin, each at the midpoint between a bin and the next non-empty one."""
    nonempty_bins = binned_df.agg(
        *(F.sort_array(F.collect_set(name)) for name in columns)
    ).first()
    thresholds = np.zeros((len(columns), max(map(max, nonempty_bins)) + 1))
    for axis_thresholds, bins in zip(
        thresholds, map(np.array, nonempty_bins), strict=True
    ):
        axis_thresholds[bins[:-1]] = (bins[:-1] + bins[1:]) / 2
    return thresholds


def _assign_branches(points_df: DataFrame, trunk: tiling.Tiling) -> DataFrame:
    branch_udf = F.arrow_udf(
        lambda column: pa.array(trunk.home(tiling.to_matrix(column))), "bigint"
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return points_df.withColumn("branch", branch_udf.asNondeterministic()("point"))


def _find_best_splits(points_df: DataFrame, tiers: Sequence[int]) -> DataFrame:
    """Return each node's best split, majority ``tier`` and child ``sizes``. Only aggregates are shuffled."""
    bins_df = points_df.select(
        "branch", "label", "weight", F.posexplode("point").alias("axis", "bin")
    )
    aggregations = F.expr("sum(weight) AS weight"), F.expr("count(*) AS size")
    histograms_df = bins_df.groupBy("branch", "axis", "bin", "label").agg(*aggregations)
    return histograms_df.groupBy("branch").applyInArrow(
        lambda histogram: _find_histogram_split(histogram, tiers), _SPLIT
    )


def _find_histogram_split(histogram: pa.Table, tiers: Sequence[int]) -> pa.Table:
    axes, bins, sizes = (histogram[name].to_numpy() for name in ("axis", "bin", "size"))
    node_ids = np.zeros(len(histogram), dtype=np.int64)
    counts = _weighted_class_counts(histogram, tiers)
    axis_masks = axes == np.unique(axes)[:, None]
    (axis,), (last_bin,), (gain,) = gini.find_best_splits(
        (node_ids[mask], bins[mask], counts[mask]) for mask in axis_masks
    )
    child_sizes = [
        sizes[axis_masks[axis] & child_mask].sum()
        for child_mask in (bins <= last_bin, bins > last_bin)
    ]
    best_split = {
        "axis": axis,
        "last_bin": last_bin,
        "gain": gain,
        "tier": tiers[counts.sum(axis=0).argmax()],
    }
    return pa.Table.from_pylist(
        [{"branch": histogram["branch"][0].as_py(), **best_split, "sizes": child_sizes}]
    )


def _predict(probes: pa.Table, branch: pa.Table) -> pa.Table:
    *splits, tiers = (
        branch[name][0].values.to_numpy() for name in (*tiling.Tiling._fields, "tier")
    )
    leaf_ids = tiling.Tiling(*splits).home(tiling.to_matrix(probes["point"]))
    return pa.table(
        {"_probe": probes["_probe"], "_tier": pa.array(tiers[leaf_ids], pa.int32())}
    )


def _build_tiling(*parts: Sequence[float]) -> tiling.Tiling:
    return tiling.Tiling(*map(np.array, parts))


def _weighted_class_counts(table: pa.Table, tiers: Sequence[int]) -> np.ndarray:
    return (table["label"].to_numpy()[:, None] == tiers) * table[
        "weight"
    ].to_numpy().astype(float)[:, None]
