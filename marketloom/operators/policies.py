"""Row-level access, column masking and redaction.

These policies control the data returned to each role. They are not a security boundary: anyone who can read
the underlying files can bypass them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    explode,
    isnull,
    lit,
    split,
    when,
)

from marketloom.functions.privacy import EMAIL_PATTERN, PHONE_PATTERN

MaskingPolicy = Mapping[str, Mapping[str, Callable[[Column], Column]]]
"""Maps each role to its masking function for each protected column."""


def active_grants(grants: DataFrame) -> DataFrame:
    """Return the distinct ``role_name`` and ``ticker`` pairs that have an unrevoked grant."""
    return grants.filter(isnull("revoked_at")).select("role_name", "ticker").distinct()


def apply_row_access_policy(
    df: DataFrame, grants: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Return the rows whose ticker is granted to each of ``roles``, labelled with ``role_name``."""
    role_grants = active_grants(grants.filter(col("role_name").isin(list(roles))))
    return df.join(role_grants, "ticker").select("role_name", *df.columns)


def apply_masking_policy(
    df: DataFrame,
    protected_cols: Sequence[str],
    policy: MaskingPolicy,
    roles: Sequence[str],
) -> DataFrame:
    """Return a masked copy of every row per role. A protected column is null unless the role has a mask for it."""
    masked_cols = {}
    for column in protected_cols:
        masked = lit(None).cast(df.schema[column].dataType)
        for role, masks in policy.items():
            if column in masks:
                masked = when(
                    col("role_name") == role, masks[column](col(column))
                ).otherwise(masked)
        masked_cols[column] = masked
    return df.withColumn("role_name", explode(lit(list(roles)))).withColumns(
        masked_cols
    )


def redact_contacts(df: DataFrame, text_col: str) -> DataFrame:
    """Redact e-mail addresses and then phone numbers in a text column; add ``email_count`` and ``phone_count``."""
    for kind, pattern in (("email", EMAIL_PATTERN), ("phone", PHONE_PATTERN)):
        # Split on the pattern so that the regex runs once for both the count and the replacement.
        df = df.withColumn("_around", split(text_col, pattern)).withColumns(
            {
                text_col: array_join("_around", f"[{kind.upper()}]"),
                f"{kind}_count": array_size("_around") - 1,
            }
        )
    return df.drop("_around")
