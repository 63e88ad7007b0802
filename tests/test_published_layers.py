"""Test jobs, rules, SQL and search against tables published by an upstream job. All test data is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from marketloom.functions.text import terms
from marketloom.jobs import all_jobs
from marketloom.operators.embedding import hashed_embedding
from marketloom.operators.rules import Unique, not_null
from marketloom.plans.documents.store import EMBEDDINGS_TABLE, VECTOR_STORE_TABLE
from marketloom.plans.ingestion.lineage import IngestionRun
from marketloom.plans.layers.bars import CLEAN_BARS_TABLE
from marketloom.plans.layers.build import CLEAN_PRICES_TABLE, REJECTED_PRICES_TABLE
from marketloom.plans.layers.splits import ADJUSTED_BARS_TABLE
from marketloom.plans.quality import checkpoint
from marketloom.plans.retrieval.chunks import search_store
from marketloom.plans.retrieval.trail import RETRIEVAL_AUDIT_TABLE, record_retrievals
from marketloom.sources.catalog import run_query
from marketloom.sources.schemas import ACCESS_GRANTS, ANALYST_QUESTIONS
from marketloom.streaming.filings import CHUNKS_TABLE
from tests.support import (
    assert_same_rows,
    make_bar,
    company,
    make_filing,
    make_df,
    make_grant,
    run_spec,
    split,
    collect_tuples,
    write_tables,
)

JOBS = all_jobs()
QUOTE = "Rates ROSE and margins fell"
QUESTIONS = [{"question_id": 1, "role_name": "desk", "question_text": QUOTE.lower()}]
GRANTS = [make_grant("desk", "AAA")]
FILINGS = [
    make_filing(1, "Rates fell.", ticker="AAA"),
    make_filing(2, f"<p>{QUOTE}.</p>", ticker="aaa"),
    make_filing(3, QUOTE, ticker="BBB"),
]


def test_analytics_rules_and_sql_read_published_bars_without_raw_data(
    spark, messy_dir, empty_dir, warehouse
):
    bar_count = JOBS["silver_market_data"](
        spark, messy_dir, warehouse.root.path
    ).count()
    drawdowns = JOBS["max_drawdown"](
        spark, empty_dir, bars_table=(warehouse.root / CLEAN_BARS_TABLE).path
    )
    assert_same_rows(drawdowns, run_spec(messy_dir, "max_drawdown"))

    rules = [
        Unique("unique", CLEAN_BARS_TABLE, ["ticker", "trade_date"]),
        not_null("absent", "gold/absent", "x"),
    ]
    report = JOBS["quality_report"](spark, empty_dir, warehouse.root.path, rules)
    assert collect_tuples(report, "rule_name", "rows_checked", "passed") == [
        ("absent", None, False),
        ("unique", bar_count, True),
    ]

    sql = "SELECT count(*) FROM silver_market_data"
    assert collect_tuples(
        run_query(spark, None, sql, output_dir=warehouse.root.path)
    ) == [(bar_count,)]
    with pytest.raises(AnalysisException):
        run_query(spark, empty_dir, sql)


def test_stock_split_causes_no_drawdown_in_adjusted_bars(spark, tmp_path, warehouse):
    bars = [make_bar("AAA", "2024-01-02", 8.0), make_bar("AAA", "2024-01-03", 2.0)]
    data_dir = write_tables(
        tmp_path,
        market_data_raw=bars,
        corporate_actions=[split(1, "AAA", "2024-01-03", 4.0)],
    )
    clean_path, adjusted_path = (
        (warehouse.root / name).path for name in (CLEAN_BARS_TABLE, ADJUSTED_BARS_TABLE)
    )
    JOBS["silver_market_data"](spark, data_dir, warehouse.root.path)
    JOBS["split_adjusted_prices"](
        spark, data_dir, warehouse.root.path, bars_table=clean_path
    )
    drawdowns = [
        JOBS["max_drawdown"](spark, data_dir, bars_table=path).first()
        for path in (clean_path, adjusted_path)
    ]
    assert [row.max_drawdown for row in drawdowns] == [0.75, 0]


def test_checkpoint_and_risk_report_read_published_layers_without_rebuilding(
    spark, tmp_path, empty_dir, warehouse
):
    bars = [make_bar("AAA", f"2024-01-0{day}", float(day)) for day in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, stock_prices_raw=bars, company_overview_raw=[company("AAA", "TECH")]
    )
    JOBS["build_all_layers"](spark, data_dir, warehouse.root.path)
    # Deliberately corrupt the layers: drop one bar and put another in both the clean and quarantine tables.
    clean_prices = warehouse.write(
        CLEAN_PRICES_TABLE, warehouse.read(CLEAN_PRICES_TABLE).where("close_price > 1")
    )
    warehouse.write(REJECTED_PRICES_TABLE, clean_prices.where("close_price = 3"))

    rules = [
        not_null("broken", CLEAN_PRICES_TABLE, "absent"),
        *checkpoint.default_layer_rules()[:2],
    ]
    failures = JOBS["layer_quality_checkpoint"](
        spark, empty_dir, warehouse.root.path, rules, build=False
    )
    assert [
        (row.rule_name, row.key_date.day) for row in sorted(failures.collect())
    ] == [
        ("bar_accounted", 1),
        ("bar_accounted", 3),
    ]
    counts = collect_tuples(
        warehouse.read(checkpoint.COUNTS_TABLE),
        "rule_name",
        "rows_checked",
        "rows_failed",
    )
    assert counts == [
        ("bar_accounted", 3, 2),
        ("bar_has_profile", 2, 0),
        ("broken", None, None),
    ]
    assert (
        JOBS["company_risk_report"](spark, empty_dir, warehouse.root.path, build=False)
        .first()
        .return_count
        == 1
    )


@pytest.mark.parametrize(
    ("writer", "store"),
    [
        ("embed_chunks", EMBEDDINGS_TABLE),
        ("sync_vector_store", VECTOR_STORE_TABLE),
        ("stream_filing_index", CHUNKS_TABLE),
    ],
)
def test_quoted_chunk_ranks_first_in_every_store(
    spark, tmp_path, warehouse, writer, store
):
    JOBS[writer](
        spark,
        write_tables(tmp_path / "filings", filing_documents=FILINGS),
        warehouse.root.path,
    )
    questions_dir = write_tables(
        tmp_path / "asking", analyst_questions=QUESTIONS, access_grants=GRANTS
    )
    hits = JOBS["search_filing_store"](
        spark, questions_dir, warehouse.root.path, store=store
    )
    assert collect_tuples(hits, "hit_rank", "filing_id", "score") == [
        (1, 2, pytest.approx(1)),
        (2, 1, pytest.approx(0.4**0.5)),
    ]

    questions_and_grants = make_df(spark, ANALYST_QUESTIONS, QUESTIONS), make_df(
        spark, ACCESS_GRANTS, GRANTS
    )
    with pytest.raises(ValueError, match="64 values"):
        search_store(
            warehouse,
            store,
            *questions_and_grants,
            embed=lambda text: hashed_embedding(terms(text), 64),
        )


def test_governed_jobs_append_every_question_to_shared_audit_table(
    spark, messy_dir, warehouse
):
    job_names = [
        "governed_vector_search",
        "retrieval_context",
        "answer_questions",
        "reranked_search",
    ]
    for job_name in [*job_names, job_names[0]]:
        hits = JOBS[job_name](spark, messy_dir, warehouse.root.path)
    audit_log = warehouse.read(RETRIEVAL_AUDIT_TABLE)
    questions_per_run = (
        audit_log.toArrow()
        .to_pandas()
        .groupby(["job_name", "run_id", "recorded_at"])
        .question_id.nunique()
    )
    assert sorted(questions_per_run.index.get_level_values(0)) == sorted(
        [*job_names, job_names[0]]
    ) and set(questions_per_run) == {40}
    served = audit_log.where(f"job_name = '{job_names[0]}' AND outcome = 'SERVED'")
    columns = ("question_id", "hit_rank", "passage_id", "role_name")
    assert collect_tuples(served, *columns) == sorted(
        collect_tuples(hits, *columns) * 2
    )


def test_record_retrievals_is_idempotent_per_run(spark, warehouse):
    questions_and_grants = make_df(spark, ANALYST_QUESTIONS, QUESTIONS), make_df(
        spark, ACCESS_GRANTS, GRANTS
    )
    empty_hits = spark.createDataFrame(
        [], "question_id bigint, hit_rank int, filing_id bigint, ticker string"
    )
    run = IngestionRun()
    for _ in range(2):
        record_retrievals(warehouse, "search", *questions_and_grants, empty_hits, run)
    assert collect_tuples(
        warehouse.read(RETRIEVAL_AUDIT_TABLE), "outcome", "run_id"
    ) == [("NO_HITS", run.ingestion_id)]
