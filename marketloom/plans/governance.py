"""Role-based access control, masking and PII redaction for market data and filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.functions.privacy import (
    keep_email_domain,
    keep_last_digits,
    pseudonymize,
    reveal,
)
from marketloom.jobs import job
from marketloom.operators.policies import (
    MaskingPolicy,
    apply_masking_policy,
    redact_contacts,
    apply_row_access_policy,
)
from marketloom.plans.ingestion.filings import latest_fetches
from marketloom.plans.layers.bars import read_clean_bars
from marketloom.plans.layers.filings import read_clean_filings
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import ACCESS_GRANTS, BAR_KEY, FILING_DOCUMENTS

CONTACT_FIELDS = ("full_name", "email", "phone")
CONTACT_POLICY: MaskingPolicy = {
    "compliance": dict.fromkeys(CONTACT_FIELDS, reveal),
    "research": {
        "full_name": pseudonymize,
        "email": keep_email_domain,
        "phone": keep_last_digits,
    },
}


@job
def row_access_market_data(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("research", "trainee", "guest"),
    bars_table: str | None = None,
) -> DataFrame:
    """Apply row-level security to the cleaned bars. Each role sees only tickers for which it has an active grant."""
    bars = read_clean_bars(spark, data_dir, bars_table).select(
        *BAR_KEY, "close_price", "volume"
    )
    return apply_row_access_policy(
        bars, read_input(spark, data_dir, ACCESS_GRANTS), roles
    )


@job
def mask_filing_contacts(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("compliance", "research", "guest"),
    policy: MaskingPolicy = CONTACT_POLICY,
) -> DataFrame:
    """Mask each filing's contact fields per role. Masking is applied on read; stored values are unchanged."""
    contacts = latest_fetches(read_input(spark, data_dir, FILING_DOCUMENTS)).select(
        "filing_id", "ticker", "contact.*"
    )
    masked = apply_masking_policy(contacts, CONTACT_FIELDS, policy, roles)
    return masked.select("filing_id", "role_name", "ticker", *CONTACT_FIELDS)


@job
def redact_filing_text(
    spark: SparkSession, data_dir: str, filings_table: str | None = None
) -> DataFrame:
    """Redact email addresses and phone numbers from the cleaned filings, and count the redactions."""
    filings = read_clean_filings(spark, data_dir, filings_table)
    texts = filings.select("filing_id", col("clean_text").alias("redacted_text"))
    return redact_contacts(texts, "redacted_text")
