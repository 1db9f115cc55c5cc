"""Source tables and schemas for a text corpus."""

from featurerec.sources.tables import Source

DOCUMENTS = Source(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Source("pages", "page_id bigint, url string, html string")
BENCHMARK = Source("benchmark", "item_id bigint, text string")
LABELS = Source("labels", "doc_id bigint, quality int, toxic int")
