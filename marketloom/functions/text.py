"""Ticker normalization, HTML text extraction and tokenization into words and terms."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    translate,
    trim,
    when,
)

# An unclosed comment or element captures the remaining text in the last group, which is substituted back unchanged.
# This ends the search, which would otherwise rescan to the end from every later opening tag.
_COMMENT_PATTERN = r"(?s)(?=<!--)(?:<!--.*?-->|(.*))"
_ELEMENT_PATTERN = r"(?is)(?=<({names})[\s/>])(?:.*?</\1\s*>|(.*))"
# Matches a tag and the text since the previous tag. The anchor stops the search at the first unclosed "<" instead
# of rescanning from each later one, which matters for plain-text filings with many comparison operators.
_TEXT_AND_TAG_PATTERN = r"\G([^<]*+)<[^>]*+>"
# Decode the ampersand last so that double-escaped text is decoded only once.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}
_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r\xA0]"
# Matches any whitespace run except a single space, which is by far the most common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = (
    f"{_WHITESPACE_PATTERN}(?:{_WHITESPACE_PATTERN}+|(?<! ))"
)


def standard_ticker(ticker: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving non-ASCII letters unchanged."""
    trimmed = trim(ticker)
    upper = translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    # Nearly all tickers are already uppercase, and the regex check is much cheaper than translate().
    return when(trimmed.rlike("[a-z]"), upper).otherwise(trimmed)


def html_to_text(html: Column) -> Column:
    """Extract plain text from an HTML document, collapsing whitespace to single spaces."""
    text = regexp_replace(html, _COMMENT_PATTERN, "$1 ")
    # An unclosed script element may be followed by closed style elements, and vice versa. Substitute a non-breaking
    # space, because a regular space could complete an opening tag match in the next pass.
    for tag_names in ("script|style", "script", "style"):
        text = regexp_replace(
            text, _ELEMENT_PATTERN.format(names=tag_names), "$2\N{NO-BREAK SPACE}"
        )
    text = regexp_replace(text, _TEXT_AND_TAG_PATTERN, "$1 ")
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def content_hash(text: Column | str) -> Column:
    """Return the lowercase SHA-256 hex digest of the text's UTF-8 bytes."""
    return sha2(text, 256)


def words(clean_text: Column | str) -> Column:
    """Split whitespace-normalized text, such as the output of ``html_to_text``, on single spaces."""
    return split(clean_text, " ")


def count_words(text: Column | str) -> Column:
    """Count words separated by any ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def terms(text: Column | str) -> Column:
    """Extract lowercased ASCII alphanumeric tokens in order of appearance."""
    # Lowercase after extraction, because a few non-ASCII characters lowercase to ASCII letters.
    return transform(regexp_extract_all(text, lit(r"\p{Alnum}+"), 0), lower)
