"""Run a streaming job by name on directories of incoming Parquet files."""

from pyspark.sql import SparkSession

from featurerec.sources.tables import MOVIES
from featurerec.streaming.attribution import Attribution
from featurerec.streaming.edits import (
    CatalogUpserts,
    EditMatches,
    IndexUpdates,
    ListRefreshes,
)
from featurerec.streaming.likes import (
    LikeRecommendations,
    TasteProfiles,
    TrendingFeatures,
)
from featurerec.streaming.visits import ViewerSessions

STREAM_JOBS = {
    "catalog": CatalogUpserts,
    "index": IndexUpdates,
    "lists": ListRefreshes,
    "matches": EditMatches,
    "answers": LikeRecommendations,
    "trending": TrendingFeatures,
    "profiles": TasteProfiles,
    "visits": ViewerSessions,
    "attribution": Attribution,
}


def run_stream(
    spark: SparkSession,
    name: str,
    movies_path: str,
    output: str,
    *source_paths: str,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> None:
    """Run a streaming job until all available input is processed, or indefinitely at trigger interval ``every``."""
    if name not in STREAM_JOBS:
        raise ValueError(
            f"There is no streaming job {name!r}. Choose from: {', '.join(STREAM_JOBS)}."
        )
    sources = STREAM_JOBS[name].logs
    if len(source_paths) != len(sources):
        raise ValueError(
            f"The job {name!r} needs the paths of: {', '.join(source.name for source in sources)}."
        )
    job = STREAM_JOBS[name](output, MOVIES.read(spark, movies_path))
    streams = [
        source.stream(spark, path, bytes_per_batch)
        for source, path in zip(sources, source_paths, strict=True)
    ]
    trigger = {"processingTime": every} if every else {"availableNow": True}
    job.start(*streams, **trigger).awaitTermination()
