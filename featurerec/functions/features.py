"""Column expressions for ranked feature lists, ordered from most to least important."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of features in a well-formed item.
KEY_FEATURES = 5


def feature_set(features: Column) -> Column:
    """Return the distinct non-null features in ascending order."""
    return F.sort_array(F.array_distinct(F.array_compact(features)))


def top_ranked_features(features: Column, arity: int = KEY_FEATURES) -> Column:
    """Return the top ``arity`` distinct non-null features in rank order."""
    return F.slice(
        F.reverse(F.array_distinct(F.reverse(F.array_compact(features)))), 1, arity
    )


def rank_of(features: Column, feature: Column) -> Column:
    """Return the last 1-based position of ``feature`` in the list, or 0 if it is absent or either argument is null."""
    return F.when(
        F.array_contains(features, feature), _last_position(features, feature)
    ).otherwise(0)


def rank_map(features: Column) -> Column:
    """Return a map from each distinct non-null feature to its rank, sorted by feature."""
    return F.map_from_entries(
        F.transform(
            feature_set(features),
            lambda feature: F.struct(feature, _last_position(features, feature)),
        )
    )


def shared_ranks(features: Column, other_features: Column) -> Column:
    """Return the features in both lists as an array of ``(feature_id, item_rank, other_rank)``. Never null."""
    shared = F.transform(
        F.array_compact(F.array_intersect(features, other_features)),
        lambda feature: F.struct(
            feature.alias("feature_id"),
            _last_position(features, feature).alias("item_rank"),
            _last_position(other_features, feature).alias("other_rank"),
        ),
    )
    return F.coalesce(shared, F.array())


def list_validation_errors(
    features: Column, arity: int = KEY_FEATURES
) -> dict[str, Column]:
    """Return a non-null boolean condition for each feature list validation error, keyed by error name."""
    non_null_count = F.array_size(F.array_compact(features))
    distinct_count = F.array_size(feature_set(features))
    errors = {
        "null_list": features.isNull(),
        "null_element": non_null_count < F.array_size(features),
        "repeated_feature": distinct_count < non_null_count,
        "wrong_arity": distinct_count != arity,
    }
    return {
        name: F.coalesce(condition, F.lit(False)) for name, condition in errors.items()
    }


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array with the names of the conditions that evaluate to true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def is_well_formed(features: Column, arity: int = KEY_FEATURES) -> Column:
    """Check whether the list has exactly ``arity`` elements, all distinct and non-null. Never null."""
    has_expected_size = (F.array_size(features) == arity) & (
        F.array_size(feature_set(features)) == arity
    )
    return F.coalesce(has_expected_size, F.lit(False))


def _last_position(features: Column, existing_feature: Column) -> Column:
    return (
        F.size(features) + 1 - F.array_position(F.reverse(features), existing_feature)
    ).cast("int")
