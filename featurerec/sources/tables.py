"""Table definitions with explicit schemas. Schemas are never inferred from the files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featurerec.sources.files import safe_overwrite_writer

CATALOG_SCHEMA = "item_id bigint, features array<bigint>"
POSTINGS_SCHEMA = "item_id bigint, feature_id bigint, feature_rank int"
LISTS_SCHEMA = "item_id bigint, other_id bigint, score bigint, position int"
RECS_SCHEMA = "item_id bigint, recs array<struct<other_id:bigint,score:bigint>>"


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, overwriting earlier output, and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Source:
    """An input table definition. The table is stored in a data directory as ``<name>.parquet``."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a file or directory with this table's schema."""
        return spark.read.format(file_format).schema(self.schema).load(path)

    def stream(
        self, spark: SparkSession, path: str, bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read a Parquet file, or a directory of incoming Parquet files, as a stream.

        Every micro-batch reads its merge targets, so a backlog is cheapest to process as a single batch.
        """
        reader = spark.readStream.schema(self.schema)
        if bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        parent, slash, name = path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")


MOVIES = Source(
    "movies", "item_id bigint, features array<bigint>, title string, release_year int"
)
FEATURE_NAMES = Source("feature_names", "feature_id bigint, kind string, name string")
CREDITS = Source("movie_credits", "item_id bigint, feature_id bigint, billing int")
CHANGES = Source(
    "movie_changes",
    "change_id bigint, item_id bigint, deleted boolean, features array<bigint>, "
    "changed_at timestamp, received_at timestamp",
)
FEED = Source("movie_feed", "line_id bigint, line string")
PAIR_REQUESTS = Source(
    "pair_requests", "request_id bigint, item_id bigint, other_id bigint"
)
RANK_PROBES = Source("rank_probes", "item_id bigint, feature_id bigint")
EDITOR_PICKS = Source(
    "editor_picks",
    "list_id bigint, item_id bigint, picks array<struct<other_id:bigint,score:bigint>>",
)
AFFILIATE_LINES = Source("affiliate_lines", "line_id bigint, line string")
LIKES = Source(
    "viewer_likes",
    "like_id bigint, viewer_id bigint, item_id bigint, liked_at timestamp, received_at timestamp",
)
IMPRESSIONS = Source(
    "impressions",
    "impression_id bigint, viewer_id bigint, item_id bigint, other_id bigint, slot int, "
    "shown_at timestamp, clicked boolean",
)
LINE_ITEMS = Source("lineitem", "l_partkey bigint, l_suppkey bigint, l_quantity double")
