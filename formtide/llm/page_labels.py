"""Label web pages as good or bad from their full content when no human labels are available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from formtide.llm.compression_bands import QualityRules, apply_quality_rules
from formtide.llm.quality_classifier import fit_quality_classifier

# Unclosed comments and elements match to the end of the page, which avoids quadratic rescanning.
_BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|aside|footer)[\s>].*?(?:</\1\s*+>|\z))"
_BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:p|br|div|li|h[1-6]|t[dhr]|title|pre|section|article)\b[^<>]*+>"
)
_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*+>"
# Entities produced by HTML escaping. "amp" must come last to avoid double unescaping.
_HTML_ENTITIES = {
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "#39": "'",
    "#x27": "'",
    "nbsp": " ",
    "amp": "&",
}


def visible_text(html: Column) -> Column:
    """Strip markup, scripts and navigation from HTML, replacing block tags with newlines."""
    text = regexp_replace(html, _BOILERPLATE_PATTERN, "")
    text = regexp_replace(
        regexp_replace(text, _BLOCK_TAG_PATTERN, "\n"), _TAG_PATTERN, ""
    )
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(f"&{entity};"), lit(character))
    return text


def label_pages(
    pages: DataFrame, rules: QualityRules = QualityRules(), html_col: str = "html"
) -> DataFrame:
    """Add ``is_good``: whether a page's text passes the quality rules and the quality classifier.

    The classifier is trained on the input pages. Pages with no words, including null and empty
    ones, get a null label. Pages are never truncated, and duplicate rows get the same label. An
    existing ``is_good`` column is overwritten; all other columns are preserved.
    """
    row = struct("*").dropFields("is_good").alias("row")
    texts = pages.select(row, explode(array(visible_text(col(html_col)))).alias("text"))
    scored = (
        fit_quality_classifier(texts)
        .score(texts)
        .withColumnRenamed("kept", "is_fluent")
    )
    is_good = when(col("n_words") > 0, col("kept") & col("is_fluent")).alias("is_good")
    return apply_quality_rules(scored, rules).select("row.*", is_good)
