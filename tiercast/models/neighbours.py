"""K-nearest-neighbour classification as a spatial join, avoiding a cross join.

Fitting partitions feature space into tiles (k-d tree leaves) with similar numbers of training rows. Each query
row (a *probe*) is first searched in its own tile, which bounds its search radius. Adjacent tiles are searched
only for probes whose radius crosses a tile boundary. Approximate search skips that second step.
Only tiles with probes are shuffled, and skewed tiles are salted to distribute their probes across tasks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.sql_text import sql_array
from tiercast.models import tiling
from tiercast.models.examples import Examples
from tiercast.operators.joins import broadcast_if_small, get_broadcast_limit
from tiercast.runtime import materialise, register_modules_by_value

register_modules_by_value(__name__, tiling.__name__)

# Quantise features to units of 1e-7, the finest monetary precision, so that equal distances compare equal.
_UNITS = 10_000_000
# Tile boundaries are estimated from samples, as in a range partitioner.
_SAMPLES_PER_TILE = 32
# Tiles are at least about half full after a split, and each needs two tree nodes of three numbers.
_BORDER_BYTES_PER_FULL_TILE = 96
_BORDERS = "axis array<bigint>, cut array<double>, child array<bigint>"
_PROBES_PER_TASK = 50_000


def knn_classifier(
    examples: Examples,
    k: int = 5,
    exact: bool = True,
    tile_rows: int = 8192,
    sample_rows: int = 100_000,
) -> PipelineModel:
    """Fit a ``k``-nearest-neighbour classifier using Euclidean distance on the unscaled features.

    Distance ties are broken by the smaller key and vote ties by the lower tier. The model adds ``prediction``,
    ``voters`` (the neighbour count) and ``farthest`` (the largest neighbour distance).

    Tiles are split until all have fewer than twice ``tile_rows`` rows, sampling at most about ``sample_rows``
    points per tile. The boundaries are broadcast, which supports five billion rows at the defaults; larger
    datasets need larger tiles.
    """
    if examples.size / tile_rows * _BORDER_BYTES_PER_FULL_TILE > get_broadcast_limit(
        examples.rows.sparkSession
    ):
        raise ValueError(
            f"The borders of tiles of {tile_rows} rows would be too large to broadcast; raise tile_rows."
        )
    # Among rows with identical features, only the k smallest keys can be selected as neighbours.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*examples.features).orderBy("key")
    )
    eligible_df = examples.rows.withColumn("_seniority", duplicate_rank).filter(
        f"_seniority <= {k}"
    )
    points = materialise(
        eligible_df.select(
            _point_column(examples.features), "key", "label", F.expr("0L AS tile")
        )
    )
    model = NeighbourVote(*_partition_into_tiles(points, k, tile_rows, sample_rows))
    return PipelineModel([model._set(inputCols=examples.features, k=k, exact=exact)])


class NeighbourVote(Transformer, HasInputCols, MLReadable, MLWritable):
    """Fitted KNN model holding its params, the training points with their tile IDs, and the tile boundaries."""

    k = Param(Params._dummy(), "k", "how many neighbours vote", TypeConverters.toInt)
    exact = Param(
        Params._dummy(),
        "exact",
        "whether to search beyond a row's own tile",
        TypeConverters.toBoolean,
    )

    def __init__(
        self, points: DataFrame | None = None, borders: Broadcast | None = None
    ):
        super().__init__()
        self.points = points
        self.borders = borders

    def _transform(self, dataset: DataFrame) -> DataFrame:
        k = self.getOrDefault(self.k)
        indexed_df = materialise(
            dataset.withColumn("_probe", F.monotonically_increasing_id())
        )
        probes = indexed_df.select("_probe", _point_column(self.getInputCols()))
        candidates = _find_candidate_neighbours(
            probes, self.points, self.borders, k, self.getOrDefault(self.exact)
        )
        predictions = (
            candidates.withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy("_probe").orderBy("squared", "key")
                ),
            )
            .filter(f"place <= {k}")
            .groupBy("_probe")
            .agg(
                F.mode("label", deterministic=True).alias("prediction"),
                F.expr("int(count(*)) AS voters"),
                F.expr(f"sqrt(max(squared)) / {_UNITS} AS farthest"),
            )
        )
        return (
            indexed_df.join(predictions, "_probe", "left")
            .drop("_probe")
            .fillna({"voters": 0})
        )

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.points.orderBy("tile").write.parquet(f"{path}/points")
        borders = pa.table(
            [[array] for array in self.instance.borders.value],
            names=tiling.Tiling._fields,
        )
        self.sparkSession.createDataFrame(borders).write.parquet(f"{path}/borders")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> NeighbourVote:
        model = super().load(path)
        model.points = self.sparkSession.read.parquet(f"{path}/points")
        borders = self.sparkSession.read.parquet(f"{path}/borders").first()
        model.borders = self.sparkSession.sparkContext.broadcast(
            tuple(map(np.array, borders))
        )
        return model


def _point_column(features: Sequence[str]) -> Column:
    quantised_sql = sql_array(f"rint(double(`{name}`) * {_UNITS})" for name in features)
    return F.expr(f"{quantised_sql} AS point")


def _find_candidate_neighbours(
    probes: DataFrame, points: DataFrame, borders: Broadcast, k: int, exact: bool
) -> DataFrame:
    """Return ``_probe``, ``squared`` distance, ``key`` and ``label`` for the k nearest points per searched tile."""
    candidates = _search_neighbours(
        _assign_tiles(probes, borders), points, k, borders if exact else None
    )
    if exact:
        candidates = materialise(candidates)
        cross_tile_probes = candidates.select(
            "_probe", "point", F.explode("other_tiles").alias("tile")
        )
        candidates = candidates.unionByName(
            _search_neighbours(cross_tile_probes, points, k)
        )
    return candidates.select("_probe", F.inline("neighbours"))


def _assign_tiles(df: DataFrame, borders: Broadcast) -> DataFrame:
    tile_udf = F.arrow_udf(
        lambda column: pa.array(
            tiling.Tiling(*borders.value).home(tiling.to_matrix(column))
        ),
        "bigint",
    )
    return materialise(df.withColumn("tile", tile_udf("point")))


def _partition_into_tiles(
    points: DataFrame, k: int, tile_rows: int, sample_rows: int
) -> tuple[DataFrame, Broadcast]:
    """Iteratively split oversized tiles on the executors, keeping at least k points per tile.

    Sampling uses a hash of the key, so the tiles do not depend on the input partitioning.
    """
    samples_per_tile = min(tile_rows, max(_SAMPLES_PER_TILE, 4 * k))
    sc = points.sparkSession.sparkContext
    sample_rate = F.least(
        F.lit(samples_per_tile / tile_rows),
        max(sample_rows, 2 * samples_per_tile) / F.col("count"),
    )
    is_sampled = (
        F.shiftrightunsigned(F.xxhash64("key", "tile"), 11) < sample_rate * 2.0**53
    )

    def build_subtree(sample: pa.Table) -> pa.Table:
        subtree = tiling.Tiling.of(
            tiling.to_matrix(sample["point"]), samples_per_tile, k
        )
        return pa.table(
            [sample["tile"][:1], *([array] for array in subtree)],
            names=["tile", *subtree._fields],
        )

    tree = tiling.Tiling.of(np.empty((0, 0)), samples_per_tile, k)
    while True:
        borders = sc.broadcast(tuple(tree))
        if len(tree.child) > 1:
            points = _assign_tiles(points, borders)
        oversized_tiles = materialise(
            points.groupBy("tile").count().filter(F.col("count") >= 2 * tile_rows)
        )
        if oversized_tiles.isEmpty():
            return points, borders
        samples = (
            points.join(broadcast_if_small(oversized_tiles), "tile")
            .filter(is_sampled)
            .select("tile", "point")
        )
        subtrees = (
            samples.groupBy("tile")
            .applyInArrow(build_subtree, f"tile bigint, {_BORDERS}")
            .filter("size(child) > 1")
        )
        if not (subtree_rows := subtrees.collect()):
            return points, borders
        tree = tree.grafted(
            {
                tile: tiling.Tiling(*map(np.array, arrays))
                for tile, *arrays in subtree_rows
            }
        )


def _search_neighbours(
    probes: DataFrame, points: DataFrame, k: int, borders: Broadcast | None = None
) -> DataFrame:
    """Find each probe's neighbours in its ``tile``; given ``borders``, also list the ``other_tiles`` to search."""
    salt_counts = probes.groupBy("tile").agg(
        F.expr(f"ceil(count(*) / {_PROBES_PER_TASK}) AS shares")
    )
    salt_counts = broadcast_if_small(materialise(salt_counts))
    salt_sql = "pmod(xxhash64(_probe), shares) AS share"
    all_salts_sql = "explode(sequence(0L, shares - 1)) AS share"
    salted_probes = probes.join(salt_counts, "tile").selectExpr(
        *probes.columns, salt_sql
    )
    replicated_points = points.join(salt_counts, "tile").selectExpr(
        *points.columns, all_salts_sql
    )
    neighbour_type = (
        f"struct<key: {dict(points.dtypes)['key']}, label: int, squared: double>"
    )
    schema = f"_probe bigint, point array<double>, neighbours array<{neighbour_type}>, other_tiles array<bigint>"
    cogrouped = salted_probes.groupBy("tile", "share").cogroup(
        replicated_points.groupBy("tile", "share")
    )
    return cogrouped.applyInArrow(
        lambda tile_probes, tile_points: _search_tile(
            tile_probes, tile_points, k, borders
        ),
        schema,
    )


def _search_tile(
    probes: pa.Table, points: pa.Table, k: int, borders: Broadcast | None
) -> pa.Table:
    points = points.sort_by("key")
    probe_matrix = tiling.to_matrix(probes["point"])
    sq_distances = np.empty((len(probe_matrix), 0))
    neighbour_indices = np.empty(0, dtype=np.int64)
    probe_indices = other_tiles = np.empty(0, dtype=np.int64)
    if len(points):
        sq_distances, neighbour_indices = tiling.find_k_nearest(
            tiling.to_matrix(points["point"]), probe_matrix, k
        )
        if borders:
            probe_indices, other_tiles = tiling.Tiling(*borders.value).others_within(
                probe_matrix, sq_distances[:, -1]
            )
    neighbours = (
        points.select(["key", "label"])
        .take(neighbour_indices.ravel())
        .append_column("squared", [sq_distances.ravel()])
    )
    neighbours = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in neighbours], neighbours.column_names
    )
    row_offsets = np.arange(len(probe_matrix) + 1)
    return (
        probes.select(["_probe", "point"])
        .append_column(
            "neighbours",
            pa.ListArray.from_arrays(row_offsets * sq_distances.shape[1], neighbours),
        )
        .append_column(
            "other_tiles",
            pa.ListArray.from_arrays(
                probe_indices.searchsorted(row_offsets), other_tiles
            ),
        )
    )
