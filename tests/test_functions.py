"""Tests for the column expressions, using synthetic and deliberately malformed text."""

import re

import pytest
from pyspark.sql.functions import col, lit, parse_json, repeat

from marketloom.functions import coerce, dates, payloads, privacy, text, vectors
from marketloom.operators.policies import redact_contacts
from tests.messy_tables import HTML_PIECES
from tests.support import at, day


def assert_maps(spark, column_fn, expected, data_type="string"):
    """Assert that a single-column function maps each input to its expected output."""
    pairs = list(expected.items() if isinstance(expected, dict) else expected)
    input_df = spark.createDataFrame(
        [(value,) for value, _ in pairs], f"given {data_type}"
    )
    results = input_df.select(column_fn(col("given"))).toArrow().column(0).to_pylist()
    assert list(zip((value for value, _ in pairs), results)) == pairs


def test_to_number_accepts_only_decimals_in_double_range(spark):
    malformed = [
        "None",
        "-",
        ".",
        "NaN",
        "Infinity",
        "12d",
        "1f",
        "1,000",
        "1_000",
        "",
        "1e999",
        "12\n",
        "0x1p3",
        None,
    ]
    accepted = {"12": 12, "+.85": 0.85, " 1.25e1 ": 12.5, "7.": 7}
    assert_maps(spark, coerce.to_number, {**accepted, **dict.fromkeys(malformed)})


def test_to_integer_accepts_only_digits_in_int64_range(spark):
    accepted = {"3000000000": 3_000_000_000, " -7 ": -7, str(2**63 - 1): 2**63 - 1}
    assert_maps(
        spark,
        coerce.to_integer,
        {**accepted, **dict.fromkeys(["12.0", "1e3", "", str(2**63), "7L"])},
    )


def test_to_date_accepts_only_complete_valid_dates(spark):
    malformed = [
        "2024-02-30",
        "2024-03",
        "2024",
        " 2024-01-02",
        "2024-01-02 10:00",
        "02-01-2024",
        "2024-01-02\n",
    ]
    assert_maps(
        spark,
        coerce.to_date,
        {"2024-9-3": day("2024-09-03"), **dict.fromkeys(malformed)},
    )


def test_default_if_absent_and_default_if_blank_differ_on_null_and_empty_fields(spark):
    def extract_symbol(body):
        return payloads.default_if_absent(parse_json(body), "symbol", lit("ASKED"))

    assert_maps(
        spark,
        extract_symbol,
        {
            "{}": "ASKED",
            '{"symbol": null}': None,
            '{"symbol": ""}': "",
            '{"symbol": 7}': "7",
        },
    )
    assert_maps(
        spark,
        lambda unit: coerce.default_if_blank(unit, "?"),
        {None: "?", "": "?", " ": " "},
    )


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [at("2024-11-30T23:59:59.999999"), at("1969-12-31T23:59:59.5")]
    assert_maps(
        spark,
        dates.utc_date,
        zip(timestamps, [day("2024-11-30"), day("1969-12-31")]),
        "timestamp",
    )
    assert_maps(
        spark,
        dates.utc_hour,
        zip(timestamps, [at("2024-11-30T23:00"), at("1969-12-31T23:00")]),
        "timestamp",
    )


def test_standard_ticker_trims_only_spaces_and_uppercases_only_ascii(spark):
    assert_maps(
        spark,
        text.standard_ticker,
        {" ab.b ": "AB.B", "\tAB": "\tAB", "éßa": "éßA", None: None},
    )


def test_converts_html_to_plain_text(spark):
    expected = {
        "<p>a</p><p>b</p>": "a b",
        "a<!-- <script> -->b</script>c": "a b c",
        "a<SCRIPT x>\nif (1 < 2) f('<b>')</Script >b<style>p{}</style>": "a b",
        "<scripted>kept</scripted>": "kept",
        "&amp;lt; &lt;b&gt; &quot;&#39; &copy;": "&lt; <b> \"' &copy;",
        " a&nbsp;\u00a0\r\n b\tc\u2003d ": "a b c\u2003d",
        "1 < 2": "1 < 2",
    }
    assert_maps(spark, text.html_to_text, expected)


def test_terms_extracts_ascii_tokens_before_lowercasing(spark):
    assert_maps(
        spark,
        text.terms,
        {
            "R&D's Q4 naïve \u212a İ": ["r", "d", "s", "q4", "na", "ve"],
            "—": [],
            None: None,
        },
    )


def test_masks_reveal_only_email_domain_and_last_digits(spark):
    assert_maps(
        spark,
        privacy.keep_email_domain,
        {"a@b@c.example": "***@c.example", "none": "***", None: None},
    )
    assert_maps(
        spark,
        privacy.keep_last_digits,
        {"(555) 555-01 02x": "(***) ***-01 02x", "123": "123"},
    )


def test_redaction_matches_reference_regexes(spark):
    texts = [
        first + sep + second
        for first in HTML_PIECES[-16:]
        for sep in ("", " ")
        for second in HTML_PIECES[-16:]
    ]
    redacted_df = redact_contacts(
        spark.createDataFrame([(t, t) for t in texts], "given string, text string"),
        "text",
    )
    for original, *result in redacted_df.collect():
        without_emails, email_count = re.subn(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[EMAIL]", original
        )
        phone_pattern = r"(?<!\d)(\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|\(\d{3}\) \d{3}-\d{4})(?!\d)"
        expected_text, phone_count = re.subn(phone_pattern, "[PHONE]", without_emails)
        assert result == [expected_text, email_count, phone_count]


@pytest.mark.parametrize(
    "piece", ["<", "a", "a.", "&", "<!--", "<script ", "<style ", "<script <style "]
)
def test_long_texts_with_unclosed_markup_are_preserved(spark, piece):
    repeats = 1_000_000 // len(piece)
    texts_df = spark.range(1).select(
        text.html_to_text(repeat(lit(piece), col("id") + repeats)).alias("text")
    )
    assert redact_contacts(texts_df, "text").first().text == (piece * repeats).strip()


def test_removes_html_elements_after_unclosed_element(spark):
    expected = {
        "a<script>b<style>c</style>d": "a b d",
        "a<style>b<script>c</script>d<!--e": "a b d<!--e",
        "<script<style>a</style>>b</script>": "b",
    }
    assert_maps(spark, text.html_to_text, expected)


def test_valid_vectors_are_complete_finite_and_nonzero(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0] * 3,
    ]
    expected = [([0.0, -2.0], True), *[(vector, False) for vector in invalid_vectors]]
    assert_maps(
        spark,
        lambda vector: vectors.is_valid_vector(vector, 2),
        expected,
        "array<float>",
    )
