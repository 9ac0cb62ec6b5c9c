"""Reconciliation of the payment webhooks against the finance team's ledger."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, to_date, when

from footfall.functions.numbers import or_zero
from footfall.plans.tables import deduplicate_payments
from footfall.quality import comparisons, rules, suite
from footfall.quality.comparisons import ReconciliationRule
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize_if_large

WEBHOOKS = "payment_data"
LEDGER = "payment_ledger"
SHARED_COLUMNS = ("unique_id", "email", "created_at", "payment_status", "total_amount")
DAILY_ENTRY_BOUNDS = (2, 400)


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments found only in the webhooks (a) or the ledger (b), compared to the cent."""
    webhooks = read_table(spark, data_dir, WEBHOOKS)
    ledger = read_table(spark, data_dir, LEDGER)
    differences = comparisons.diff_rows(
        webhooks, ledger, columns=SHARED_COLUMNS, decimals=2
    )
    return differences.withColumn(
        "total_amount", col("total_amount").cast("decimal(38,2)")
    )


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose row counts differ between the webhooks and the ledger."""
    webhooks = read_table(spark, data_dir, WEBHOOKS)
    ledger = read_table(spark, data_dir, LEDGER)
    source = when(col("side") == "a", WEBHOOKS).otherwise(LEDGER).alias("source")
    differences = comparisons.diff_value_counts(webhooks, ledger, "email")
    return differences.select(source, "email", "num_rows")


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts between the ledger (a) and the webhooks (b)."""
    webhooks = read_table(spark, data_dir, WEBHOOKS)
    ledger = read_table(spark, data_dir, LEDGER)
    counts = comparisons.compare_row_counts(
        _with_payment_date(ledger), _with_payment_date(webhooks), ["date_day"]
    )
    in_bounds = rules.between(or_zero("count_a"), *DAILY_ENTRY_BOUNDS)
    return counts.withColumn("out_of_bounds", ~in_bounds)


def check_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days where deduplicated webhooks (a) and the ledger (b) differ beyond tolerance."""
    reconciliation_rules = {
        "row_count": ReconciliationRule(count("*")),
        "customer_count": ReconciliationRule(count_distinct("email")),
        "amount_absolute": ReconciliationRule(
            F.sum("total_amount"), tolerance=Decimal("0.50")
        ),
        "amount_percent": ReconciliationRule(
            F.sum("total_amount"), relative_tolerance=Decimal("0.05")
        ),
    }
    webhooks = deduplicate_payments(spark, data_dir)
    ledger = read_table(spark, data_dir, LEDGER)
    mismatches = comparisons.find_aggregate_mismatches(
        _with_payment_date(webhooks),
        _with_payment_date(ledger),
        reconciliation_rules,
        ["date_day"],
    )
    return mismatches.withColumns(
        {name: col(name).cast("decimal(38,4)") for name in ("value_a", "value_b")}
    )


def ledger_sign_off(
    spark: SparkSession, data_dir: str, max_mismatches: int = 100
) -> DataFrame:
    """Reconcile the full ledger against the deduplicated webhooks for finance sign-off.

    Up to `max_mismatches` mismatched entries produce a warning. Any control total mismatch fails.
    """
    deliveries = read_table(spark, data_dir, WEBHOOKS)
    ledger = read_table(spark, data_dir, LEDGER)
    payments = materialize_if_large(deduplicate_payments(spark, data_dir))
    differences = comparisons.diff_rows(
        ledger, payments, columns=SHARED_COLUMNS, decimals=2
    )
    control_totals = {
        "payments": ReconciliationRule(count_distinct("unique_id"), count("*")),
        "customers": ReconciliationRule(count_distinct("email")),
        "amount": ReconciliationRule(
            F.sum("total_amount"), relative_tolerance=Decimal("0.01")
        ),
    }
    payment_counts = comparisons.compare_row_counts(ledger, payments)
    delivery_counts = comparisons.compare_row_counts(ledger, deliveries)
    checks = {
        "one_entry_per_payment": (payment_counts, F.sum("diff_count"), max_mismatches),
        "fewer_entries_than_deliveries": (
            delivery_counts,
            F.sum("row_count_delta"),
            max_mismatches,
        ),
        "same_content": (differences, comparisons.difference_score(), max_mismatches),
        "same_totals": (
            comparisons.find_aggregate_mismatches(ledger, payments, control_totals),
            count("*"),
            0,
        ),
    }
    return suite.build_report(
        suite.CheckResult(LEDGER, "*", name, *check_args)
        for name, check_args in checks.items()
    )


def _with_payment_date(payments: DataFrame) -> DataFrame:
    return payments.where(isnotnull("created_at")).withColumn(
        "date_day", to_date("created_at")
    )
