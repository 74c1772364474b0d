"""Declarative field validation rules and the standard quote form definition."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FieldRule:
    """HTML validation constraints for a single form control.

    ``control`` is text, email, tel, select or textarea. Lengths are UTF-16 code units, ``pattern``
    is a JavaScript regular expression, and ``choices`` are the option values of a select.
    """

    name: str
    control: str
    required: bool = False
    min_length: int | None = None
    max_length: int | None = None
    pattern: str | None = None
    choices: tuple[str, ...] = ()


Form = tuple[FieldRule, ...]

# The service codes and the fields of the standard quote form, in page order.
SERVICES = ("oficinas", "pisos", "condominios", "residencial", "comercial", "nieve")
QUOTE_FORM: Form = (
    FieldRule("name", "text", required=True, min_length=2, max_length=100),
    FieldRule("email", "email", required=True),
    FieldRule("phone", "tel", pattern=r"[0-9\+\-\s]*"),
    FieldRule("service", "select", required=True, choices=SERVICES),
    FieldRule("message", "textarea", max_length=500),
)
FIELDS = tuple(rule.name for rule in QUOTE_FORM)
