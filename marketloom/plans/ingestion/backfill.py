"""Resumable backfill that loads a backlog of responses in weekly batches."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, trunc, xxhash64

from marketloom.functions.dates import utc_date, utc_midnight
from marketloom.jobs import job
from marketloom.plans.ingestion.feeds import PRICES, Feed
from marketloom.plans.ingestion.loader import StagedLoad, raw_table, stage_load
from marketloom.plans.ingestion.reports import LoadReport
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import API_RESPONSES, BAR_KEY, BAR_VALUE_COLUMNS
from marketloom.sources.warehouse import Warehouse


def fetch_week_start() -> Column:
    """Return the Monday of the UTC week in which a response was fetched."""
    return trunc(utc_date("fetched_at"), "week")


class Backfill:
    """Backfill a feed with one load per week, oldest first.

    The same file publishes a week's rows and marks its run as finished, so the two are committed atomically.
    Progress is stored in the warehouse, so a new instance resumes where the previous one stopped. Run names include
    the count and a hash of the week's response IDs, so a week is reloaded when it receives late-arriving responses.
    """

    def __init__(
        self,
        feed: Feed,
        responses_df: DataFrame,
        warehouse: Warehouse,
        stored: DataFrame | None = None,
    ):
        self.feed = feed
        self.responses = responses_df.filter(col("feed") == feed.name)
        self.warehouse = warehouse
        self.stored = stored

    def pending_weeks(self) -> dict[date, str]:
        """Map each week not covered by a finished run to its run name, oldest first."""
        weekly_stats_df = self.responses.groupBy(fetch_week_start()).agg(
            F.count("*"), F.hex(bit_xor(xxhash64("response_id")))
        )
        run_names = {
            week: f"backfill-{week}-{count}-{digest}"
            for week, count, digest in sorted(weekly_stats_df.collect())
        }
        finished_runs = raw_table(self.warehouse, self.feed).finished_runs()
        return {
            week: run_name
            for week, run_name in run_names.items()
            if run_name not in finished_runs
        }

    def run(self, stop_in_run: int | None = None) -> list[LoadReport]:
        """Load all pending weeks.

        To test recovery, ``stop_in_run=n`` stops after staging the n-th run but before publishing it.
        """
        pending_runs = self.pending_weeks()
        responses_df = self._spread(len(pending_runs))
        reports = []
        for run_number, week in enumerate(pending_runs, start=1):
            staged_load = self._stage(responses_df, week)
            if run_number == stop_in_run:
                return reports
            reports.append(staged_load.publish(pending_runs[week]))
        if not raw_table(self.warehouse, self.feed).exists:
            stage_load(self.feed, self.responses, self.warehouse, self.stored).publish()
        return reports

    def _spread(self, num_weeks: int) -> DataFrame:
        # Responses are clustered by week, so with few input files most cores would be idle unless we repartition.
        parallelism = self.warehouse.spark.sparkContext.defaultParallelism
        if self.responses.rdd.getNumPartitions() < parallelism * num_weeks:
            return self.responses.repartition(parallelism, "response_id")
        return self.responses

    def _stage(self, responses_df: DataFrame, week: date) -> StagedLoad:
        fetched_at = col("fetched_at")
        in_week = (fetched_at >= utc_midnight(week)) & (
            fetched_at < utc_midnight(week + timedelta(weeks=1))
        )
        staged_load = stage_load(
            self.feed, responses_df.filter(in_week), self.warehouse, self.stored
        )
        if staged_load.version:
            return staged_load
        # A week with no rows to load still needs a table version so that its run can be marked as finished.
        return replace(
            staged_load, version=raw_table(self.warehouse, self.feed).stage_unchanged()
        )


@job
def resume_price_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_in_run: int | None = 2,
) -> DataFrame:
    """Backfill price responses in weekly runs, simulating one interruption and then resuming.

    The interruption occurs between staging and publishing run number ``stop_in_run``; None disables it.
    ``run_week`` is the week of the last run that included a bar, or null for stored bars that no run updated.
    """
    warehouse = Warehouse(spark, output_dir)
    responses_df = read_input(spark, data_dir, API_RESPONSES)
    stored_df = read_input(spark, data_dir, PRICES.table)
    if stop_in_run:
        Backfill(PRICES, responses_df, warehouse, stored_df).run(stop_in_run)
    Backfill(PRICES, responses_df, warehouse, stored_df).run()
    return (
        raw_table(warehouse, PRICES)
        .read()
        .select(*BAR_KEY, *BAR_VALUE_COLUMNS, fetch_week_start().alias("run_week"))
    )
