"""Expressions over emails, actions and CSV fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    replace,
    substring_index,
    translate,
    trim,
    when,
)


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only spaces. Tabs and other whitespace count as content."""
    return trim(text) == ""


def normalize_email(email: Column) -> Column:
    """Trim spaces and lowercase ASCII letters only. An empty result becomes null."""
    return null_if_empty(translate(trim(email), ascii_uppercase, ascii_lowercase))


def normalize_action(action: Column) -> Column:
    """Trim spaces and uppercase ASCII letters only, so that Unicode look-alikes do not match a known action."""
    return translate(trim(action), ascii_lowercase, ascii_uppercase)


def mail_provider(email: Column) -> Column:
    """Return the normalized domain after the last ``@``, or null if there is none."""
    return when(email.contains("@"), normalize_email(substring_index(email, "@", -1)))


def is_malformed_email(email: Column) -> Column:
    """Return whether an email contains a space or is not two non-empty parts separated by a single ``@``."""
    return ~email.rlike(r"\A[^@ ]+@[^@ ]+\z")


def csv_field(text: Column) -> Column:
    """Format the text as a CSV field, quoting it if it is empty or contains a comma, a quote or a line break."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text)
