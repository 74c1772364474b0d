"""Normalize names, email addresses, phone numbers and referrers for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    left,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

DIRECT_CHANNEL = "(direct)"

_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüñç"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuunc"
_DISTINCTIVE_HANDLE_PATTERN = r"(?=.{10})[a-z]{4,}+[0-9].*"
_CHUNK_LENGTH = 64


def extract_email_domain(email: Column) -> Column:
    """Return the lowercased text after the last @ in an email address."""
    return lower(substring_index(email, "@", -1))


def normalize_phone(phone: Column) -> Column:
    """Return a number's last ten digits; null if it has fewer, or is filler like 000-000-0000."""
    digits = substring(regexp_replace(phone, "[^0-9]+", ""), -10, 10)
    return _null_unless_full_match(digits, r"([0-9])(?!\1{9})[0-9]{9}")


def extract_referrer_channel(referrer: Column) -> Column:
    """Return the lowercased host of an HTTP or HTTPS referrer, otherwise ``(direct)``."""
    host = regexp_extract(referrer, r"(?i)\Ahttps?://([^/:?#]*)", 1)
    return when(host != "", lower(host)).otherwise(DIRECT_CHANNEL)


def tokenize_name(name: Column) -> Column:
    """Split a name into distinct lowercase tokens, without accents or punctuation."""
    normalized = regexp_replace(
        translate(lower(name), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    return array_distinct(regexp_extract_all(normalized, lit(r"\p{L}+"), 0))


def build_fuzzy_email_key(email: Column) -> Column:
    """Return an email's ASCII letters and digits, excluding its +tag, or null if fewer than six.

    The key tolerates extra spaces, a comma in place of a dot, and a duplicated or missing @.
    """
    normalized = regexp_replace(lower(email), r"\+[^@+]*+(?=@)|[^a-z0-9]", "")
    return _null_unless_full_match(normalized, ".{6,}")


def extract_distinctive_handle(email: Column) -> Column:
    """Return the user-chosen part of an email address if it is unlikely to match by chance.

    Uses the local part, adding the first domain label if the local part alone is not distinctive.
    For example, ``ana.ruiz.1984@mail.example`` and ``ana@ruiz-1984.example`` have the same handle.
    """
    local_part = concat(substring_index(email, "@", 1), lit("@"))
    with_domain_label = regexp_extract(email, r"\A[^@]*+@[^.]*+", 0)
    handles = (build_fuzzy_email_key(part) for part in (local_part, with_domain_label))
    return coalesce(
        *(
            _null_unless_full_match(handle, _DISTINCTIVE_HANDLE_PATTERN)
            for handle in handles
        )
    )


def typo_variants(text: Column) -> Column:
    """Return fuzzy match keys for a string and each of its single-character deletions.

    Two strings share a key if they differ by one insertion, deletion, substitution or
    transposition. Each key holds the chunk with the typo and a hash of the rest, which bounds its
    size. Chunks overlap by one character to cover transpositions at chunk boundaries.
    """

    def build_chunk_keys(start: Column) -> Column:
        def build_keys(length: int, variants: Column) -> Column:
            context_hash = xxhash64(left(text, start - 1), substr(text, start + length))
            hashes = array_repeat(context_hash, size(variants))
            return zip_with(
                hashes, variants, lambda h, variant: concat_ws(":", h, variant)
            )

        chunk = substring(text, start, _CHUNK_LENGTH + 1)
        positions = sequence(lit(1), greatest(F.length(chunk), lit(1)))
        deletions = transform(positions, lambda pos: overlay(chunk, lit(""), pos, 1))
        unchanged = array(substring(text, start, _CHUNK_LENGTH))
        return concat(
            build_keys(_CHUNK_LENGTH + 1, deletions),
            build_keys(_CHUNK_LENGTH, unchanged),
        )

    starts = sequence(lit(1), F.length(text) + 1, lit(_CHUNK_LENGTH))
    return flatten(transform(starts, build_chunk_keys))


def _null_unless_full_match(text: Column, regex: str) -> Column:
    """Return ``text`` if it fully matches ``regex``, otherwise null, evaluating it only once."""
    return get(regexp_extract_all(text, lit(rf"\A{regex}\z"), 0), 0)
