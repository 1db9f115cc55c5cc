"""Audience size forecasting for new titles, using only their ranked features."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.operators.catalog import feature_postings
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.recommenders.viewers import with_audience
from featurerec.sources.store import VersionedFolder

# Smoothing pseudo-count: target-encode each feature as if it had this many extra items at the mean target.
_PRIOR_HOLDERS = 5
_INPUT_COLUMNS = [
    "mean_appeal",
    "leading_appeal",
    "mean_fame",
    "leading_fame",
    "length",
]


def with_target(catalog: DataFrame, likes: DataFrame) -> DataFrame:
    """Add a ``target`` column holding ``log1p`` of the item's viewer count."""
    return (
        with_audience(catalog, likes)
        .withColumn("target", F.log1p("audience"))
        .drop("audience")
    )


@dataclass(frozen=True)
class AudienceModel:
    """A linear regression on the target and count encodings of an item's features.

    ``records`` holds per-feature training statistics: the item count (``holders``) and the sum of those items'
    residuals from the mean target (``surplus``).
    """

    records: DataFrame
    pipeline: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "AudienceModel":
        """Fit on ``item_id, features, target`` rows. With an empty training set, the model predicts zero."""
        centred = train_df.withColumn(
            "own_surplus", F.col("target") - _mean_target(train_df)
        )
        postings = feature_postings(centred, ["item_id", "own_surplus"])
        feature_stats = materialize(
            postings.groupBy("feature_id").agg(
                F.count("*").alias("holders"), F.sum("own_surplus").alias("surplus")
            )
        )
        # Exclude each item's own contribution so it is encoded like a new title, which avoids target leakage.
        leave_one_out = lookup(postings, feature_stats, "feature_id").withColumns(
            {
                "holders": F.col("holders") - 1,
                "surplus": F.col("surplus") - F.col("own_surplus"),
            }
        )
        stages = [
            VectorAssembler(inputCols=_INPUT_COLUMNS, outputCol="inputs"),
            LinearRegression(
                featuresCol="inputs", labelCol="target", regParam=0.01, solver="normal"
            ),
        ]
        examples = materialize(
            _with_inputs(train_df, leave_one_out).select(*_INPUT_COLUMNS, "target")
        )
        if examples.isEmpty():
            examples = train_df.sparkSession.range(1).select(
                *(F.lit(0.0).alias(name) for name in examples.columns)
            )
        return cls(feature_stats, Pipeline(stages=stages).fit(examples))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AudienceModel":
        """Load the latest saved version of the model."""
        version_path = VersionedFolder(spark, path).latest()
        return cls(
            spark.read.parquet(f"{version_path}/records"),
            PipelineModel.load(f"{version_path}/regression"),
        )

    def save(self, path: str) -> None:
        """Save the model atomically. The previous version stays current until the write completes."""
        with VersionedFolder(self.records.sparkSession, path).draft() as staging_path:
            self.records.write.parquet(f"{staging_path}/records")
            self.pipeline.save(f"{staging_path}/regression")

    def predict(self, catalog: DataFrame) -> DataFrame:
        """Add ``predicted``, a non-negative estimate of the target. Unseen features are treated as average."""
        postings_with_stats = lookup(
            feature_postings(catalog), self.records, "feature_id", "left"
        ).fillna(0, ["holders", "surplus"])
        predictions = self.pipeline.transform(
            _with_inputs(catalog, postings_with_stats)
        )
        return predictions.select(
            *catalog.columns, F.greatest("prediction", F.lit(0.0)).alias("predicted")
        )


def evaluate_forecast(
    predictions: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Return the held-out mean squared error of the model and of a baseline that predicts the training mean."""
    metrics = predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.avg((F.col("target") - F.col("predicted")) ** 2).alias("model_squared_error"),
        F.avg((F.col("target") - _mean_target(train_df)) ** 2).alias(
            "constant_squared_error"
        ),
    )
    return metrics.first().asDict()


def _mean_target(train_df: DataFrame) -> float:
    return train_df.agg(F.avg("target")).first()[0] or 0.0


def _with_inputs(items: DataFrame, postings_with_stats: DataFrame) -> DataFrame:
    target_encoding = F.col("surplus") / (F.col("holders") + _PRIOR_HOLDERS)
    log_count = F.log1p("holders")
    inputs = postings_with_stats.groupBy("item_id").agg(
        F.avg(target_encoding).alias("mean_appeal"),
        F.sum(target_encoding / F.col("feature_rank")).alias("leading_appeal"),
        F.avg(log_count).alias("mean_fame"),
        F.sum(log_count / F.col("feature_rank")).alias("leading_fame"),
        F.log1p(F.count("*")).alias("length"),
    )
    return items.join(inputs, "item_id", "left").fillna(0, _INPUT_COLUMNS)
