"""Parse and deduplicate a supplier's catalog feed of raw JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.features import is_well_formed

_ENVELOPE_SCHEMA = (
    "movie struct<item_id: bigint, features: array<bigint>>, damaged string"
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damaged",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse ``line_id, line`` rows, adding ``item_id``, ``features`` and ``fault``.

    ``fault`` is ``malformed`` (not a single JSON object, or a field of the wrong type), ``no_id``,
    ``bad_features`` (not a well-formed list) or null. Invalid lines never fail the job.
    """
    line = F.col("line")
    # Spark's parser ignores anything after the first JSON value. A line contains exactly one value if it
    # parses both as the only element of an array and as a field of an object.
    is_single_value = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    envelope = F.from_json(
        F.concat(F.lit('{"movie":'), line, F.lit("}")),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    movie = F.when(
        is_single_value & F.col("envelope.damaged").isNull(), F.col("envelope.movie")
    )
    error_code = (
        F.when(F.col("movie").isNull(), "malformed")
        .when(F.col("movie.item_id").isNull(), "no_id")
        .when(~is_well_formed(F.col("movie.features")), "bad_features")
    )
    parsed = lines.withColumn("envelope", envelope).withColumn("movie", movie)
    return parsed.select(
        "line_id", "line", "movie.item_id", "movie.features", error_code.alias("fault")
    )


def resolve_feed(parsed: DataFrame) -> DataFrame:
    """Replace ``fault`` with ``status``, marking each item's last valid line loaded and earlier ones superseded."""
    latest_valid_lines = (
        parsed.where(F.col("fault").isNull())
        .groupBy("item_id")
        .agg(F.max("line_id").alias("line_id"))
        .select("line_id", F.lit("loaded").alias("status"))
    )
    status = F.coalesce("fault", "status", F.lit("superseded"))
    return (
        parsed.join(latest_valid_lines, "line_id", "left")
        .withColumn("status", status)
        .drop("fault")
    )
