"""Masking functions for PII columns and regex patterns for detecting PII in free text."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_replace, sha2

_EMAIL_LOCAL_CHAR = r"[\p{Alnum}._%+-]"
# An address can only begin at the start of a run of local-part characters or at the end of the previous match.
# Anchoring there finds the same addresses and keeps matching linear on long runs without an @.
EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}"
PHONE_PATTERN = (
    r"(?=[\d(])(?<!\d)(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|\(\d{3}\) \d{3}-)\d{4}(?!\d)"
)


def reveal(value: Column) -> Column:
    """Return the value unmasked."""
    return value


def pseudonymize(text: Column) -> Column:
    """Hash the text with SHA-256, so that equal values can still be grouped and joined."""
    return sha2(text, 256)


def keep_email_domain(email: Column) -> Column:
    """Mask everything before the last @, or the entire string if there is no @."""
    return concat(lit("***"), regexp_extract(email, r"@[^@]*\z", 0))


def keep_last_digits(text: Column, count: int = 4) -> Column:
    """Mask all but the last ``count`` digits with asterisks."""
    return regexp_replace(text, rf"\d(?=(?:\D*+\d){{{count}}})", "*")
