"""Pipeline that turns raw documents into a packing layout for training sequences.

Each stage consumes the output of the previous one. Cheap filters run first, and text is modified only after
deduplication and benchmark decontamination. Edge cases follow each operator's documented behavior: null and
blank texts are dropped in the first stage, and duplicate rows in the second.
"""

from pyspark.sql import DataFrame, SparkSession

from featurerec.llm.decontamination import drop_contaminated
from featurerec.llm.packing import packing_layout
from featurerec.llm.quality import drop_low_quality
from featurerec.llm.secret_scan import redact_secrets
from featurerec.llm.simhash import drop_near_duplicates
from featurerec.llm.tables import BENCHMARK, DOCUMENTS
from featurerec.plans.scratch import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and documents rejected by a classifier trained on the corpus's weak labels."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and SimHash near-duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. No rows are dropped, and rows without credentials are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 4096-token sequences. A null or empty text contributes only its end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet in the shared directory."""
    docs = DOCUMENTS.load(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
