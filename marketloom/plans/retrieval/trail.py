"""The compliance audit trail shared by all access-controlled passage and chunk retrieval jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from marketloom.operators.policies import active_grants
from marketloom.plans.ingestion.lineage import IngestionRun
from marketloom.sources.warehouse import Warehouse

RETRIEVAL_AUDIT_TABLE = "audit/retrievals"


def record_retrievals(
    warehouse: Warehouse,
    job_name: str,
    questions: DataFrame,
    grants: DataFrame,
    results: DataFrame,
    run: IngestionRun | None = None,
) -> None:
    """Append an audit record for each row in ``results``, plus a rank-0 record for each question without hits.

    A question without hits is DENIED if its role has no active grant, or none for the requested ticker; otherwise
    it is NO_HITS. Existing records are never modified, and the append is idempotent per job and ``run``.
    """
    run = run or IngestionRun()
    audit_table = warehouse.table(RETRIEVAL_AUDIT_TABLE)
    run_columns = {
        "job_name": lit(job_name),
        "run_id": lit(run.ingestion_id),
        "recorded_at": lit(run.loaded_at),
    }
    is_current_run = (col("run_id") == run.ingestion_id) & (col("job_name") == job_name)
    if audit_table.exists and not audit_table.read().filter(is_current_run).isEmpty():
        return

    # A null ticker means the question has no company filter, so any active grant for its role authorizes it.
    ticker_or_null = explode(array("ticker", lit(None)))
    entitlements = (
        active_grants(grants)
        .select("role_name", ticker_or_null)
        .distinct()
        .toDF("role", "company")
    )
    is_authorized = (col("role_name") == col("role")) & col("ticker").eqNullSafe(
        col("company")
    )
    question_roles = questions.join(entitlements, is_authorized, "left").select(
        "question_id", "role_name", "role"
    )
    source_columns = [
        col(name) if name in results.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in (("passage_id", "bigint"), ("chunk_no", "int"))
    ]
    hits = results.select(
        "question_id", "hit_rank", "filing_id", "ticker", *source_columns
    )
    outcome = (
        when(isnotnull("hit_rank"), "SERVED")
        .when(isnull("role"), "DENIED")
        .otherwise("NO_HITS")
    )
    audit_records = question_roles.join(hits, "question_id", "left").withColumns(
        {**run_columns, "outcome": outcome, "hit_rank": zeroifnull("hit_rank")}
    )
    audit_table.append(
        audit_records.select(
            *("job_name", "question_id", "hit_rank", "role_name", "outcome"),
            *("filing_id", "ticker", "passage_id", "chunk_no", "run_id", "recorded_at"),
        )
    )
