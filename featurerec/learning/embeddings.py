"""Low-dimensional item embeddings that capture similarity even between items with no shared features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.learning.factorization import leading_subspace, with_unit_vectors
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import with_group_size

# Entries are divided by this power of the feature's item count, so common features like genres don't dominate.
_FEATURE_DAMPING = 0.35


def learn_embeddings(
    postings: DataFrame, dimensions: int = 32, passes: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``item_id, embedding`` for every item with at least one feature.

    Runs latent semantic analysis on the item-feature matrix, giving top-ranked features the most weight.
    Features that often co-occur get similar vectors, and so do the items that have them.
    Embeddings are L2-normalized; compare them by dot product.
    """
    with_counts = with_group_size(postings, "feature_id", "holders")
    weight = F.col("feature_rank") ** -0.5 * F.col("holders") ** -_FEATURE_DAMPING
    entries = materialize(
        with_counts.select("item_id", "feature_id", weight).toDF(
            "row", "column", "weight"
        )
    )
    vectors = leading_subspace(entries, dimensions, passes, seed).row_vectors()
    return with_unit_vectors(vectors).select(
        F.col("row").alias("item_id"),
        F.col("vector").cast("array<float>").alias("embedding"),
    )
