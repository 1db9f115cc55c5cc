"""Queries that run the corpus operators on a data directory with their production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.llm.columns import id_fold
from featurerec.llm.decontamination import find_contamination
from featurerec.llm.lm_scoring import language_model_scores
from featurerec.llm.packing import packing_layout
from featurerec.llm.quality import score_quality
from featurerec.llm.secret_scan import BASE_RULES, find_secrets
from featurerec.llm.simhash import near_duplicate_classes
from featurerec.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from featurerec.llm.toxicity import fit_toxicity_model, score_toxicity
from featurerec.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from featurerec.llm.warc import extract_pages, read_warc, write_warc
from featurerec.plans.scratch import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    verdicts = classify_urls(PAGES.load(spark, data_dir), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 4096-token sequences."""
    return packing_layout(DOCUMENTS.load(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag."""
    return score_quality(DOCUMENTS.load(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark items."""
    return find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = near_duplicate_classes(DOCUMENTS.load(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM resolved
"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, then read back each page's record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(PAGES.load(spark, data_dir), warc_dir)
    return extract_pages(read_warc(spark, warc_dir)).drop("url")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-likelihood under language models trained on 90% of the documents."""
    return language_model_scores(
        DOCUMENTS.load(spark, data_dir), held_out=id_fold(10) == 0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a neural network trained with a third of the labels held out."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = id_fold(3).eqNullSafe(1)
    model = fit_toxicity_model(documents, LABELS.load(spark, data_dir).where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )
