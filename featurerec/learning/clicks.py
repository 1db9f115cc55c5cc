"""Click models for tuning the scoring weights and reranking candidates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurerec.analysis.evaluation import click_counts
from featurerec.functions.features import rank_map, shared_ranks
from featurerec.functions.numbers import array_sum_by
from featurerec.functions.scoring import DEFAULT_WEIGHTS
from featurerec.operators.scoring import with_pair_features
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.recommenders.variants import OTHER_KIND, with_kind
from featurerec.sources.store import VersionedFolder

KINDS = ("actor", "director", "genre", "theme", OTHER_KIND)
WEIGHT_TERMS = ("shared", "rank_sum", "gap_sum", "slot")

_PAIR_INPUT_COLUMNS = [
    "shared",
    "gap_sum",
    "best_points",
    "penalty",
    *(f"{kind}_points" for kind in KINDS),
]
_INPUT_COLUMNS = [
    *_PAIR_INPUT_COLUMNS,
    "is_unknown",
    "is_same",
    "slot_place",
    "slot_depth",
    "slot_missing",
]
_MIN_PROBABILITY = 1e-6


def learn_score_weights(catalog: DataFrame, impressions: DataFrame) -> DataFrame:
    """Fit an unregularized logistic regression of clicks on the score components and return ``term, coefficient``.

    The terms are the ``intercept``, the ``slot`` and three aggregates over the shared features: their count
    (``shared``), the sum of the source item's ranks (``rank_sum``) and the sum of absolute rank differences
    (``gap_sum``). Impressions with identical terms and label are aggregated into one weighted row, so the
    optimizer never rescans the impression log.
    """
    ranks = F.col("ranks")
    label_counts = F.create_map(
        F.lit(1.0), "n_clicked", F.lit(0.0), F.col("shown") - F.col("n_clicked")
    )
    weighted_examples = materialize(
        with_pair_features(click_counts(impressions), catalog)
        .dropna(subset=["features", "other_features"])
        .withColumn("ranks", shared_ranks(F.col("features"), F.col("other_features")))
        .select(
            F.size(ranks).alias("shared"),
            array_sum_by(ranks, lambda pair: pair["item_rank"]).alias("rank_sum"),
            array_sum_by(
                ranks, lambda pair: F.abs(pair["item_rank"] - pair["other_rank"])
            ).alias("gap_sum"),
            "slot",
            F.explode(label_counts).alias("label", "weight"),
        )
        .groupBy(*WEIGHT_TERMS, "label")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") > 0)
    )
    coefficients = [0.0] * (len(WEIGHT_TERMS) + 1)
    if weighted_examples.select("label").distinct().count() == 2:
        regression = LogisticRegression(weightCol="weight", tol=1e-15, maxIter=500)
        model = regression.fit(
            VectorAssembler(
                inputCols=list(WEIGHT_TERMS), outputCol="features"
            ).transform(weighted_examples)
        )
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    terms = F.map_from_arrays(F.lit([*WEIGHT_TERMS, "intercept"]), F.lit(coefficients))
    return catalog.sparkSession.range(1).select(
        F.explode(terms).alias("term", "coefficient")
    )


def featurize_impressions(
    impressions: DataFrame, catalog: DataFrame, feature_names: DataFrame
) -> DataFrame:
    """Add the :class:`ClickRanker` input columns and the baseline ``score`` to ``item_id, other_id, slot`` rows.

    Feature kinds are joined to the catalog because it is far smaller than the pairs table. Pair features are
    then computed row by row.
    """
    ranks = catalog.select(
        "item_id",
        F.explode_outer(rank_map(F.col("features"))).alias("feature_id", "rank"),
    )
    by_item = with_kind(ranks, feature_names).groupBy("item_id")
    items = materialize(
        by_item.agg(
            F.collect_list(F.struct("feature_id", "rank", "kind")).alias("_own")
        )
    )
    other_items = items.select("item_id", "_own.feature_id", "_own.rank").toDF(
        "other_id", "_features", "_ranks"
    )

    def score_feature(feature: Column) -> Column:
        other_rank = F.get(
            "_ranks",
            F.array_position("_features", feature["feature_id"]).cast("int") - 1,
        )
        points = DEFAULT_WEIGHTS.points(feature["rank"], other_rank)
        rank_gap = F.abs(feature["rank"] - other_rank)
        return F.struct(
            points.alias("points"), rank_gap.alias("gap"), feature["kind"].alias("kind")
        )

    # Only top-ranked features score positive points. Summing over those keeps very long lists from being outliers.
    def sum_over_positive_features(value_fn: Callable[[Column], Column]) -> Column:
        return array_sum_by(
            F.col("_parts"),
            lambda part: F.when(part["points"] > 0, value_fn(part)).otherwise(0),
        )

    def sum_points_for_kind(kind: str) -> Column:
        return sum_over_positive_features(
            lambda part: F.when(part["kind"] == kind, part["points"]).otherwise(0)
        )

    shared_features = F.filter(
        "_own", lambda feature: F.array_contains("_features", feature["feature_id"])
    )
    pairs = lookup(
        lookup(impressions, other_items, "other_id", "left"), items, "item_id", "left"
    )
    clamped_slot = F.greatest("slot", F.lit(1))
    featurized = pairs.withColumn(
        "_parts", F.coalesce(F.transform(shared_features, score_feature), F.array())
    ).withColumns(
        {
            "is_unknown": (F.isnull("_own") | F.isnull("_features")).cast("int"),
            "score": array_sum_by(F.col("_parts"), lambda part: part["points"]),
            "shared": sum_over_positive_features(lambda _: F.lit(1)),
            "gap_sum": sum_over_positive_features(lambda part: part["gap"]),
            "best_points": F.greatest(F.array_max("_parts.points"), F.lit(0)),
            "penalty": F.log1p(
                array_sum_by(
                    F.col("_parts"), lambda part: F.greatest(-part["points"], F.lit(0))
                )
            ),
            **{f"{kind}_points": sum_points_for_kind(kind) for kind in KINDS},
            "is_same": F.zeroifnull(
                (F.col("item_id") == F.col("other_id")).cast("int")
            ),
            "slot_place": clamped_slot,
            "slot_depth": F.log(clamped_slot),
            "slot_missing": F.isnull("slot").cast("int"),
        }
    )
    return featurized.drop("_own", "_features", "_ranks", "_parts")


@dataclass(frozen=True)
class ClickRanker:
    """A logistic regression click model. Its methods take rows from :func:`featurize_impressions`."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, featurized: DataFrame) -> "ClickRanker":
        """Fit the model on rows where ``clicked`` is not null."""
        # Laplace smoothing: one click and one non-click keep the fit finite even if the log lacks either class.
        prior = featurized.sparkSession.range(2, numPartitions=1).select(
            *[F.lit(0)] * len(_INPUT_COLUMNS), "id"
        )
        examples = _with_label(featurized).select(*_INPUT_COLUMNS, "label").union(prior)
        stages = [
            VectorAssembler(inputCols=_INPUT_COLUMNS, outputCol="features"),
            LogisticRegression(regParam=1e-3),
        ]
        return cls(Pipeline(stages=stages).fit(examples))

    @classmethod
    def load(cls, path: str) -> "ClickRanker":
        """Load the latest saved version of the model."""
        return cls(
            PipelineModel.load(VersionedFolder(SparkSession.active(), path).latest())
        )

    def save(self, path: str) -> None:
        """Save the model as a new version. The previous version stays current until the write completes."""
        with VersionedFolder(SparkSession.active(), path).draft() as folder:
            self.pipeline.save(folder)

    def predict(self, featurized: DataFrame) -> DataFrame:
        """Add ``click_probability``, which is strictly between 0 and 1."""
        probability = vector_to_array(F.col("probability"))[1]
        clamped = F.greatest(
            F.least(probability, F.lit(1 - _MIN_PROBABILITY)), F.lit(_MIN_PROBABILITY)
        )
        return self.pipeline.transform(featurized).select(
            *featurized.columns, clamped.alias("click_probability")
        )


def rerank_lists(
    lists: DataFrame, catalog: DataFrame, feature_names: DataFrame, ranker: ClickRanker
) -> DataFrame:
    """Rerank short candidate lists by ``click_probability``, scoring each entry as if shown in the first slot.

    Returns ``item_id, other_id, score, click_probability, position`` and the input position as ``old_position``.
    """
    candidates = lists.select(
        "item_id",
        "other_id",
        F.col("position").alias("old_position"),
        F.lit(1).alias("slot"),
    )
    predictions = ranker.predict(
        featurize_impressions(materialize(candidates), catalog, feature_names)
    )
    position = F.row_number().over(
        Window.partitionBy("item_id").orderBy(
            F.desc("click_probability"), "old_position"
        )
    )
    reranked = predictions.withColumn("position", position)
    return reranked.select(
        "item_id", "other_id", "score", "click_probability", "position", "old_position"
    )


def evaluate_click_predictions(
    predictions: DataFrame, training: DataFrame
) -> dict[str, float | None]:
    """Compute held-out log loss and ROC AUC for the model and its baselines.

    The log loss baseline always predicts the training click rate. The AUC baseline ranks by ``score``.
    """
    held_out = _with_label(predictions)
    click_rate = _with_label(training).agg(F.avg("label")).first()[0]

    def log_loss(probability: Column) -> Column:
        return -F.avg(
            F.log(F.when(F.col("clicked"), probability).otherwise(1 - probability))
        )

    def roc_auc(column: str) -> float:
        scored = held_out.select(
            "label", F.col(column).cast("double").alias("rawPrediction")
        )
        return BinaryClassificationEvaluator().evaluate(scored)

    losses = held_out.agg(
        F.count("*"), log_loss(F.col("click_probability")), log_loss(F.lit(click_rate))
    )
    row_count, model_loss, baseline_loss = losses.first()
    return {
        "held_out_rows": row_count,
        "model_log_loss": model_loss,
        "constant_log_loss": baseline_loss,
        "model_roc_area": roc_auc("click_probability") if row_count else None,
        "score_roc_area": roc_auc("score") if row_count else None,
    }


def _with_label(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["clicked"]).withColumn(
        "label", F.col("clicked").cast("double")
    )
