"""Blocking and advisory field validation.

*Blocking* checks are derived from the markup by the browser; a request that fails one is never
submitted. *Advisory* checks are run by the page and only show a warning. The two intentionally
differ: ``(202) 555-0100`` is blocked without a warning, and ``123`` is submitted with one.

Every ``check_*`` function expects a sanitized value and evaluates to true if it is valid. Only
``check_required`` rejects empty values.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    octet_length,
    replace,
    size,
    when,
)

from formtide.form import FieldRule
from formtide.functions.patterns import translate_pattern, unmatched_regexes
from formtide.functions.text import (
    WHITESPACE_CLASS,
    is_blank,
    null_to_empty,
    trim_value,
    utf16_length,
)

# Email address grammar from the HTML standard. The possessive quantifier prevents a stack
# overflow on addresses with thousands of domain labels.
_DOMAIN_LABEL_PATTERN = r"[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
HTML_EMAIL_PATTERN = rf"[a-zA-Z0-9.!#$%&'*+/=?^_`{{|}}~-]++@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})*+"

# Advisory email and phone patterns, written to match in linear time. The lookahead rejects
# whitespace, consuming printable ASCII first before falling back to the slower character class.
ADVISORY_EMAIL_PATTERN = (
    rf"(?=[!-~]*+[^{WHITESPACE_CLASS}]*+\z)[^@]++@[^@][^@.]*+\.[^@]++"
)
ADVISORY_PHONE_PATTERN = rf"\+?[0-9{WHITESPACE_CLASS}\-()]{{10,}}+"

# Warning messages by advisory code. The page shows them in Spanish regardless of its language.
ADVISORY_MESSAGES = {
    "email": "Por favor, ingrese un email válido",
    "phone": "Por favor, ingrese un teléfono válido",
    "required": "Este campo es obligatorio",
}


def sanitize_value(value: Column, control: str) -> Column:
    """Sanitize a raw value as a browser does for this control type before validation."""
    value = null_to_empty(value)
    if control == "select":
        return value
    if control == "textarea":
        return replace(replace(value, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    single_line = replace(replace(value, lit("\r")), lit("\n"))
    return btrim(single_line, lit("\t\f ")) if control == "email" else single_line


def check_required(value: Column, trim: bool = False) -> Column:
    """Check that a value is non-empty. With ``trim``, whitespace-only values also fail."""
    return ~is_blank(value) if trim else value != ""


def check_length(
    value: Column,
    shortest: Column | int | None = None,
    longest: Column | int | None = None,
) -> Column:
    """Check inclusive length bounds in UTF-16 code units. Missing or null bounds are ignored.

    The UTF-16 length is between the character count and the UTF-8 byte count, so only values near
    a bound incur the cost of re-encoding.
    """
    is_valid = lit(True)
    if shortest is not None:
        is_valid &= (length(value) >= shortest) | (utf16_length(value) >= shortest)
    if longest is not None:
        is_valid &= (octet_length(value) <= longest) | (utf16_length(value) <= longest)
    return coalesce(is_valid | (value == ""), lit(True))


def check_pattern(value: Column, pattern: str) -> Column:
    """Match the full untrimmed value against a JavaScript pattern. Invalid patterns are ignored."""
    if (translation := translate_pattern(pattern)) is None:
        return lit(True)
    if translation.suits_java:
        return (value == "") | value.rlike(translation.regex)
    return (value == "") | (
        size(unmatched_regexes(value, lit([translation.regex]))) == 0
    )


def check_email_standard(value: Column) -> Column:
    """Check an email against the HTML standard: ASCII only, with no dot required in the domain."""
    return _is_empty_or_full_match(value, HTML_EMAIL_PATTERN)


def check_email_shape(value: Column) -> Column:
    """Check a trimmed email for a local part, one @, a dot inside the domain, and no whitespace."""
    return _is_empty_or_full_match(trim_value(value), ADVISORY_EMAIL_PATTERN)


def check_phone_shape(value: Column) -> Column:
    """Check a trimmed number for an optional + and 10+ digits, spaces, hyphens or parentheses."""
    return _is_empty_or_full_match(trim_value(value), ADVISORY_PHONE_PATTERN)


def blocking_checks(value: Column, rule: FieldRule) -> dict[str, Column]:
    """Return a rule's blocking checks, keyed by error code, in reporting order."""
    checks = {}
    if rule.required:
        checks["required"] = check_required(value)
    if rule.min_length is not None:
        checks["too_short"] = check_length(value, shortest=rule.min_length)
    if rule.max_length is not None:
        checks["too_long"] = check_length(value, longest=rule.max_length)
    if rule.control == "email":
        checks["type_mismatch"] = check_email_standard(value)
    if rule.pattern is not None:
        checks["pattern"] = check_pattern(value, rule.pattern)
    if rule.control == "select":
        checks["domain"] = value.isin("", *rule.choices)
    return checks


def get_blocking_code(value: Column, rule: FieldRule) -> Column:
    """Return the code of the first blocking check that a value fails, or null."""
    return get_first_failed_check(blocking_checks(value, rule))


def advisory_checks(value: Column, rule: FieldRule) -> dict[str, Column]:
    """Return the advisory checks that the page runs for a rule, keyed by advisory code."""
    checks = {}
    if rule.required:
        checks["required"] = check_required(value, trim=True)
    if rule.control == "email":
        checks["email"] = check_email_shape(value)
    if rule.control == "tel":
        checks["phone"] = check_phone_shape(value)
    return checks


def get_advisory_code(value: Column, rule: FieldRule) -> Column:
    """Return the code of the warning that the page shows for a value, or null."""
    return get_first_failed_check(advisory_checks(value, rule))


def get_advisory_message(code: Column) -> Column:
    """Return the warning message for an advisory code."""
    return coalesce(
        *(when(code == name, text) for name, text in ADVISORY_MESSAGES.items())
    )


def get_first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first failed check; later checks are not evaluated."""
    failures = [when(~is_valid, code) for code, is_valid in checks.items()]
    return coalesce(*failures, lit(None).cast("string"))


def _is_empty_or_full_match(value: Column, regex: str) -> Column:
    return value.rlike(rf"\A(?:{regex})?\z")
