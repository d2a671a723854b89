"""Evaluate data quality rules, summarise the results per batch and filter out failed batches.

A batch passes or fails as a whole: any triggered error rejects all of its rows, while warnings never do.
All batches in a DataFrame are validated in a single pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    size,
    sort_array,
    struct,
    timestamp_add,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tapehouse.functions.parsing import nan_to_null
from tapehouse.operators.rows import join_skewed
from tapehouse.quality.constraints import is_floating
from tapehouse.schemas import MAX_TICKER_LENGTH

ERROR = "error"
WARNING = "warning"


@dataclass(frozen=True)
class Rule:
    """A named check that triggers when `violations`, a per-batch aggregate, exceeds `tolerance_pct` of the rows."""

    name: str
    severity: str
    violations: Column
    tolerance_pct: float = 0


def _count_violations(condition: Column | str) -> Column:
    return (
        expr(f"count_if({condition})")
        if isinstance(condition, str)
        else count_if(condition)
    )


def error_rule(name: str, violation_condition: Column | str) -> Rule:
    """Build an error rule counting rows that match a Column or SQL condition. A null result is not a violation."""
    return Rule(name, ERROR, _count_violations(violation_condition))


def warning_rule(
    name: str, violation_condition: Column | str, tolerance_pct: float = 0
) -> Rule:
    """Build a warning rule. Violations are counted as in `error_rule`."""
    return Rule(name, WARNING, _count_violations(violation_condition), tolerance_pct)


def ticker_length_rule() -> Rule:
    """Build the error rule for tickers that exceed the stored tables' length limit."""
    return error_rule("ticker_length", f"length(ticker) > {MAX_TICKER_LENGTH}")


def _get_type_family(data_type: DataType) -> type:
    return next(
        (
            family
            for family in (IntegralType, FractionalType)
            if isinstance(data_type, family)
        ),
        type(data_type),
    )


def check_columns(
    df: DataFrame, required_columns: Mapping[str, DataType]
) -> tuple[DataFrame, list[Rule]]:
    """Validate the schema of `df` against the required columns, without reading any data.

    Returns a DataFrame on which the value rules can run, and one always-failing rule per schema mismatch:
    the error `missing_<column>` or the warning `type_<column>`. NaN is converted to null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    coerced_columns, schema_rules = {}, []
    for name, expected_type in required_columns.items():
        if name not in actual_types:
            coerced_columns[name] = lit(None).cast(expected_type)
            schema_rules.append(error_rule(f"missing_{name}", "true"))
        elif _get_type_family(actual_types[name]) is not _get_type_family(
            expected_type
        ):
            coerced_columns[name] = col(name).try_cast(expected_type)
            schema_rules.append(warning_rule(f"type_{name}", "true"))
        elif is_floating(actual_types[name]):
            coerced_columns[name] = nan_to_null(name)
    return df.withColumns(coerced_columns), schema_rules


def evaluate_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    timestamp_col: str,
    total: Column | None = None,
) -> DataFrame:
    """Evaluate all rules in a single aggregation and return one row per batch and rule.

    `validated_at` is the batch's latest `timestamp_col`. `total` overrides the row count as the batch size.
    """
    batch_stats = df.groupBy("batch_id").agg(
        array(*[rule.violations for rule in rules]).alias("counts"),
        (count("*") if total is None else total).alias("total"),
        F.max(timestamp_col).alias("validated_at"),
    )
    rule_structs = array(
        *[
            struct(*map(lit, (rule.name, rule.severity, float(rule.tolerance_pct))))
            for rule in rules
        ]
    )
    rule_metadata = rule_structs.cast(
        "array<struct<rule string, severity string, tolerance_pct double>>"
    ).alias("described")
    return batch_stats.select(
        "batch_id", "total", "validated_at", inline(arrays_zip(rule_metadata, "counts"))
    ).selectExpr(
        "batch_id",
        "described.rule",
        "described.severity",
        "counts AS violations",
        "total",
        "counts * 100 > total * described.tolerance_pct AS triggered",
        "validated_at",
    )


def _format_report(dataset: str) -> Column:
    def format_section(title: str, lines_col: str) -> Column:
        return when(
            size(lines_col) > 0, concat(lit(f"{title}:\n"), array_join(lines_col, "\n"))
        )

    utc_time = timestamp_add(
        "SECOND", unix_seconds("validated_at"), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat_ws(
        "\n",
        format_string("Validation of %s, batch %d", lit(dataset), "batch_id"),
        format_string("Time: %s UTC", utc_time.cast("string")),
        when(col("success"), "Outcome: PASSED").otherwise("Outcome: FAILED"),
        format_section("Errors", "error_lines"),
        format_section("Warnings", "warning_lines"),
    )


def verdicts(rule_results: DataFrame, dataset: str) -> DataFrame:
    """Return one row per batch with its pass/fail status, triggered rules, accepted row count and a text report."""

    def collect_triggered(severity: str, text: Column) -> Column:
        return sort_array(
            collect_list(when(col("triggered") & (col("severity") == severity), text))
        )

    report_line = expr(
        "format_string('  - %s: %d of %d (%.2f%%)', rule, violations, total, 100 * violations / total)"
    )
    batch_summaries = rule_results.groupBy("batch_id").agg(
        F.max("validated_at").alias("validated_at"),
        F.max("total").alias("total"),
        collect_triggered(ERROR, col("rule")).alias("errors"),
        collect_triggered(WARNING, col("rule")).alias("warnings"),
        collect_triggered(ERROR, report_line).alias("error_lines"),
        collect_triggered(WARNING, report_line).alias("warning_lines"),
    )
    return batch_summaries.withColumn("success", size("errors") == 0).select(
        "batch_id",
        "validated_at",
        "success",
        "errors",
        "warnings",
        size("errors").alias("error_count"),
        size("warnings").alias("warning_count"),
        when(col("success"), col("total")).otherwise(0).alias("rows_admitted"),
        _format_report(dataset).alias("report"),
    )


def apply_quality_gate(df: DataFrame, batch_results: DataFrame) -> DataFrame:
    """Keep only rows from batches that passed validation. Batches without a result are dropped."""
    return join_skewed(
        df,
        batch_results.filter("success").select("batch_id"),
        ["batch_id"],
        "left_semi",
    )
