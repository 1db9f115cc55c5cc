"""Item-to-item recommendations from ranked features, built on PySpark."""

from featurerec.functions.scoring import Weights
from featurerec.operators.candidates import (
    candidate_pairs,
    feature_peers,
    inverted_index,
    related_items,
)
from featurerec.operators.catalog import (
    feature_postings,
    load_catalog,
    lookup_ranks,
    rank_features,
    validate_catalog,
)
from featurerec.operators.ranking import (
    collect_recommendations,
    flatten_recommendations,
    merge_recommendations,
    rank_recommendations,
)
from featurerec.operators.recommend import (
    recommend,
    recommend_all,
    recommendation_lines,
    top_recommendations,
)
from featurerec.operators.scoring import (
    score_candidates,
    score_pairs,
    score_peers,
    shared_features,
)

__all__ = [
    "Weights",
    "candidate_pairs",
    "collect_recommendations",
    "feature_peers",
    "feature_postings",
    "flatten_recommendations",
    "inverted_index",
    "load_catalog",
    "lookup_ranks",
    "merge_recommendations",
    "rank_features",
    "rank_recommendations",
    "recommend",
    "recommend_all",
    "recommendation_lines",
    "related_items",
    "score_candidates",
    "score_pairs",
    "score_peers",
    "shared_features",
    "top_recommendations",
    "validate_catalog",
]
