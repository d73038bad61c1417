"""Input table definitions for a corpus."""

from cardlake.tables import Table

DOCUMENTS = Table(
    "corpus",
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

LABELS = Table("corpus", "labels", "doc_id bigint, quality int, toxic int")

BENCHMARK = Table("corpus", "benchmark", "item_id bigint, text string")

PAGES = Table("corpus", "pages", "page_id bigint, url string, html string")

CONVERSATIONS = Table(
    "corpus", "conversations", "conv_id bigint, turn bigint, role string, text string"
)
