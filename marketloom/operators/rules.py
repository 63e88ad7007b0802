"""Data-quality rules and their violation counts.

A null in a tested column fails ``not_null`` and ``ExactlyOneMatch`` and passes every other rule, so that each
defect is reported once.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketloom.operators.joins import join_skewed
from marketloom.operators.keys import has_null
from marketloom.operators.merge import union_all

logger = logging.getLogger(__name__)

_COUNTS_SCHEMA = (
    "rule_name string, table_name string, rows_checked bigint, rows_failed bigint"
)


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level predicate. All row rules for a table are evaluated in a single scan."""

    name: str
    table: str
    holds: Column

    def failing_rows(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        return read_table(self.table).filter(~self.holds)


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint on ``columns``. Every row with a duplicated key fails."""

    name: str
    table: str
    columns: Sequence[str]

    def value_counts(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        counts = (
            read_table(self.table).groupBy(*self.columns).agg(count("*").alias("_rows"))
        )
        return counts.withColumn("_fails", (col("_rows") > 1) & ~has_null(self.columns))

    def failing_rows(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        return _filter_failing_rows(
            read_table(self.table), self.value_counts(read_table), self.columns
        )


@dataclass(frozen=True)
class ForeignKey:
    """A referential integrity check: every non-null value of ``column`` must exist in the parent column."""

    name: str
    table: str
    column: str
    parent_table: str
    parent_column: str

    def value_counts(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        # Aggregate to one row per value before the join, so that frequent values can't skew it.
        counts = (
            read_table(self.table).groupBy(self.column).agg(count("*").alias("_rows"))
        )
        parent_keys = (
            read_table(self.parent_table)
            .select(col(self.parent_column).alias("_parent"))
            .distinct()
        )
        joined = counts.join(parent_keys, col(self.column) == col("_parent"), "left")
        return joined.withColumn("_fails", isnotnull(self.column) & isnull("_parent"))

    def failing_rows(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        return _filter_failing_rows(
            read_table(self.table), self.value_counts(read_table), [self.column]
        )


@dataclass(frozen=True, eq=False)
class ExactlyOneMatch:
    """Each row must have a match in exactly one of the ``parent_tables``, after applying ``parent_filter`` to them.

    ``key`` maps each parent key column to the expression over this table that it must equal.
    """

    name: str
    table: str
    key: Mapping[str, Column]
    parent_tables: Sequence[str]
    parent_filter: Column | str = "true"

    def _values(self) -> dict[str, Column]:
        return {f"_{column}": expr for column, expr in self.key.items()}

    def value_counts(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        key_cols = list(self._values())
        child_keys = (
            read_table(self.table)
            .select(*self.key.values(), lit(None))
            .toDF(*key_cols, "_parent")
        )
        parent_keys = [
            read_table(table)
            .filter(self.parent_filter)
            .select(*self.key, lit(index))
            .toDF(*child_keys.columns)
            for index, table in enumerate(self.parent_tables)
        ]
        in_one_parent = (F.min("_parent") == F.max("_parent")).eqNullSafe(
            True
        ) & ~has_null(key_cols)
        grouped = union_all([child_keys, *parent_keys]).groupBy(*key_cols)
        return grouped.agg(
            count_if(isnull("_parent")).alias("_rows"), (~in_one_parent).alias("_fails")
        )

    def failing_rows(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        df = read_table(self.table).withColumns(self._values())
        key_cols = list(self._values())
        return _filter_failing_rows(df, self.value_counts(read_table), key_cols).drop(
            *key_cols
        )


Rule = RowRule | Unique | ForeignKey | ExactlyOneMatch


def _filter_failing_rows(
    df: DataFrame, value_counts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return join_skewed(
        df, value_counts.filter("_fails").select(*key_cols), key_cols, "left_semi"
    )


def not_null(name: str, table: str, column: str) -> RowRule:
    """Build a rule that requires the column to be non-null."""
    return RowRule(name, table, isnotnull(column))


def accepted_values(name: str, table: str, column: str, values: Collection) -> RowRule:
    """Build a rule that requires the column to be one of ``values``."""
    return RowRule(name, table, col(column).isin(*values))


def matches(name: str, table: str, column: str, pattern: str) -> RowRule:
    """Build a rule that requires the entire string to match the regular expression."""
    return RowRule(name, table, col(column).rlike(rf"\A(?:{pattern})\z"))


def check_rules(
    spark: SparkSession, read_table: Callable[[str], DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Evaluate the rules and return one row per rule with ``rows_checked``, ``rows_failed`` and ``passed``.

    A rule that can't be evaluated, because it references a missing table or column, doesn't stop the others: it is
    logged and reported as failed with null counts.
    """
    results, error_rows = [], []
    row_rules: dict[str, list[RowRule]] = defaultdict(list)
    for rule in rules:
        try:
            if isinstance(rule, RowRule):
                # Building the filter makes Spark resolve the condition now rather than in the shared scan.
                read_table(rule.table).filter(rule.holds)
                row_rules[rule.table].append(rule)
            else:
                results.append(
                    _aggregate_rule_counts(rule, rule.value_counts(read_table))
                )
        except (AnalysisException, LookupError, FileNotFoundError) as error:
            logger.error("Rule %s can't be evaluated: %s", rule.name, error)
            error_rows.append((rule.name, rule.table, None, None))
    results += [
        _scan(table, read_table(table), table_rules)
        for table, table_rules in row_rules.items()
    ]
    if error_rows or not results:
        results.append(spark.createDataFrame(error_rows, _COUNTS_SCHEMA))
    passed = col("rows_failed").eqNullSafe(0).alias("passed")
    return union_all(results).select(
        "rule_name", "table_name", "rows_checked", "rows_failed", passed
    )


def _scan(table: str, df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    failure_counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(~rule.holds).alias("rows_failed"),
        )
        for rule in rules
    ]
    totals = df.agg(
        count("*").alias("rows_checked"), array(*failure_counts).alias("outcomes")
    )
    return totals.select(
        lit(table).alias("table_name"), "rows_checked", inline("outcomes")
    )


def _aggregate_rule_counts(rule: Rule, value_counts: DataFrame) -> DataFrame:
    return value_counts.select(
        lit(rule.name).alias("rule_name"),
        lit(rule.table).alias("table_name"),
        zeroifnull(F.sum("_rows")).alias("rows_checked"),
        zeroifnull(F.sum(when(col("_fails"), col("_rows")))).alias("rows_failed"),
    )
