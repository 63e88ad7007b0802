from pyspark.sql.functions import upper

from marketloom.plans.governance import mask_filing_contacts, row_access_market_data
from tests.support import at, make_bar, make_filing, collect_tuples, write_tables


def test_applies_custom_masks_and_nulls_unlisted_contact_fields(spark, tmp_path):
    # The contact details are synthetic.
    contact = {
        "full_name": "Ann Example",
        "email": "ann@a.example",
        "phone": "555-555-0100",
    }
    data_dir = write_tables(
        tmp_path,
        filing_documents=[make_filing(1, "text", contact=contact, ticker="aaa")],
    )
    masked_df = mask_filing_contacts(
        spark, data_dir, ["press", "compliance"], {"press": {"full_name": upper}}
    )
    assert collect_tuples(masked_df) == [
        (1, "compliance", "aaa", None, None, None),
        (1, "press", "aaa", "ANN EXAMPLE", None, None),
    ]


def test_row_access_requires_active_grant_for_exact_ticker(spark, tmp_path):
    def make_desk_grant(ticker, revoked_at=None):
        return {
            "role_name": "desk",
            "ticker": ticker,
            "granted_at": at("2099-01-01"),
            "revoked_at": revoked_at,
        }

    grants = [
        make_desk_grant("AAA"),
        make_desk_grant("AAA"),
        make_desk_grant("AAA", at("2024-01-01")),
        make_desk_grant("BBB", at("2024-01-01")),
        make_desk_grant("ccc"),
    ]
    bars = [make_bar(ticker, "2024-01-02", 1.0) for ticker in ("aaa", "BBB", "ccc")]
    data_dir = write_tables(tmp_path, market_data_raw=bars, access_grants=grants)
    visible_df = row_access_market_data(spark, data_dir, ["desk", "guest"])
    assert collect_tuples(visible_df, "role_name", "ticker") == [("desk", "AAA")]
