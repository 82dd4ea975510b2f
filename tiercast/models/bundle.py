"""Model bundles: a fitted model with the features, cluster centres and settings needed for inference."""

import time
import uuid
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.segments import format_prediction
from tiercast.models.logistic import predict_by_group
from tiercast.operators.rfm import DEFAULT_SETTINGS, Settings, score_measures
from tiercast.sources.notes import write_metadata

_CENTRES_SCHEMA = "measure string, cluster_id int, centre double"
_MANIFEST_SCHEMA = (
    "version string, version_name string, saved_ns bigint, settings string, "
    "model_name string, features array<string>, groups array<string>"
)


class ModelBundle(NamedTuple):
    """A named, fitted model with its input features and the cluster centres used to derive some of them."""

    name: str
    model: PipelineModel
    features: list[str]
    centres: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def add_features(self, measures_df: DataFrame) -> DataFrame:
        """Add clusters, score and segment to the RFM measures, using the centres and settings from training."""
        return score_measures(measures_df, self.centres, settings=self.settings)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``message`` columns. Both are null for rows with a missing feature."""
        # MLlib rejects nulls. Scoring such rows on placeholders is cheaper than reading the input twice.
        filled_features = (
            f"coalesce(`{name}`, 0) AS `{name}`" for name in self.features
        )
        is_complete = " AND ".join(
            f"_row.`{name}` IS NOT NULL" for name in self.features
        )
        scored_df = self.model.transform(
            df.selectExpr("struct(*) AS _row", *filled_features)
        )
        predictions_df = scored_df.selectExpr(
            "_row.*", f"if({is_complete}, prediction, NULL) AS prediction"
        )
        return predictions_df.withColumn(
            "message", format_prediction(F.col("prediction"))
        )


class GroupModels(NamedTuple):
    """Per-group ``models`` and cluster ``centres``, stored as DataFrames keyed by the ``by`` columns."""

    by: list[str]
    models: DataFrame
    centres: DataFrame
    settings: Settings

    def add_features(self, measures_df: DataFrame) -> DataFrame:
        """Add clusters, score and segment using each group's centres. They are null for groups without centres."""
        return score_measures(measures_df, self.centres, self.by, self.settings)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` using each group's model. It is null for groups without a model."""
        return predict_by_group(df, self.models, self.by)

    def save(self, model_dir: str, version_name: str | None = None) -> None:
        """Save both tables as a new version. See ``save_model`` for how versioning works."""
        version = _new_version()
        self.models.write.parquet(f"{model_dir}/{version}/models")
        self.centres.write.parquet(f"{model_dir}/{version}/centres")
        _write_manifest_entry(
            self.models.sparkSession,
            model_dir,
            version,
            version_name,
            self.settings,
            groups=self.by,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: str | None = None
    ) -> "GroupModels":
        """Load a version from ``model_dir``, defaulting to the latest."""
        entry = find_version(spark, model_dir, version)
        models_df, centres_df = (
            spark.read.parquet(f"{model_dir}/{entry.version}/{table}")
            for table in ("models", "centres")
        )
        return cls(entry.groups, models_df, centres_df, Settings.parse(entry.settings))


def save_model(
    bundle: ModelBundle, model_dir: str, version_name: str | None = None
) -> None:
    """Save the bundle as a new version under ``model_dir``, then register it in the manifest.

    The manifest entry is written last, so an interrupted save or a concurrent scoring job never mixes
    artifacts from two models. Earlier versions are retained.
    """
    version = _new_version()
    spark = bundle.centres.sparkSession
    bundle.model.save(f"{model_dir}/{version}/model")
    bundle.centres.select("measure", "cluster_id", "centre").write.parquet(
        f"{model_dir}/{version}/centres"
    )
    _write_manifest_entry(
        spark,
        model_dir,
        version,
        version_name,
        bundle.settings,
        model_name=bundle.name,
        features=bundle.features,
    )


def load_model(
    spark: SparkSession, model_dir: str, version: str | None = None
) -> ModelBundle:
    """Load a model bundle from ``model_dir``, defaulting to the latest version."""
    entry = find_version(spark, model_dir, version)
    model = PipelineModel.load(f"{model_dir}/{entry.version}/model")
    centres_df = load_centres(spark, f"{model_dir}/{entry.version}/centres")
    return ModelBundle(
        entry.model_name,
        model,
        entry.features,
        centres_df,
        Settings.parse(entry.settings),
    )


def find_version(
    spark: SparkSession, model_dir: str, version: str | None = None
) -> Row:
    """Return the latest manifest entry, filtered by version ID or name if ``version`` is given."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{model_dir}/manifest", pathGlobFilter="*.json"
    )
    if version is not None:
        manifest_df = manifest_df.filter(
            (F.col("version") == version) | (F.col("version_name") == version)
        )
    if (
        entry := manifest_df.fillna({"settings": str(DEFAULT_SETTINGS)})
        .orderBy(F.desc("saved_ns"))
        .first()
    ):
        return entry
    raise ValueError(f"{model_dir} has no model version {version!r}.")


def _new_version() -> str:
    return f"versions/{uuid.uuid4().hex}"


def _write_manifest_entry(
    spark: SparkSession,
    model_dir: str,
    version: str,
    version_name: str | None,
    settings: Settings,
    **extra_fields,
) -> None:
    entry = {
        "version": version,
        "version_name": version_name,
        "saved_ns": time.time_ns(),
        "settings": str(settings),
    }
    write_metadata(
        spark, f"{model_dir}/manifest/{uuid.uuid4().hex}.json", entry | extra_fields
    )


def load_centres(spark: SparkSession, path: str) -> DataFrame:
    """Load ungrouped cluster centres (about a dozen rows) into memory so a later refit cannot change them."""
    return spark.createDataFrame(
        spark.read.schema(_CENTRES_SCHEMA).parquet(path).toArrow(), _CENTRES_SCHEMA
    )
