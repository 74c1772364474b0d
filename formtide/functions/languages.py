"""Resolve the display language of a page."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import struct, when

DEFAULT_LANGUAGE = "es"
LANGUAGE_WITHOUT_SELECTOR = "en"
STANDARD_LANGUAGES = ("es", "en")


def get_language_or_default(lang: Column) -> Column:
    """Return the stored language unchanged, or the default if it is null or empty."""
    return when(lang != "", lang).otherwise(DEFAULT_LANGUAGE)


def resolve_page_language(stored_lang: Column, has_selector: Column) -> Column:
    """Return the page's requested language. Pages without a selector ignore the stored language."""
    return when(~has_selector, LANGUAGE_WITHOUT_SELECTOR).otherwise(
        get_language_or_default(stored_lang)
    )


def resolve_locale(
    stored_lang: Column,
    has_selector: Column,
    supported: Sequence[str] = STANDARD_LANGUAGES,
) -> Column:
    """Return a struct of the page's ``lang`` and whether it is ``supported`` (by exact match)."""
    lang = resolve_page_language(stored_lang, has_selector)
    return struct(lang.alias("lang"), lang.isin(*supported).alias("supported"))
