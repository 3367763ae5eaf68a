"""Cheap estimates for large data: distinct customers, heavy customers, quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's mergeable quantile summaries (``percentile_approx``); both keep a
fixed-size state per group that combines on the map side, so neither shuffles
the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000


def approx_customers_per_product(accepted: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per product name."""
    return accepted.groupBy("product_name").agg(
        F.approx_count_distinct("customer_name", rsd).alias("approx_customers")
    )


def approx_active_customers_by_month(accepted: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per calendar month."""
    return accepted.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.approx_count_distinct("customer_name", rsd).alias("approx_customers")
    )


def approx_sale_amount_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile sale amount per year."""
    q = F.percentile_approx("total_cost", [0.5, 0.9, 0.99], accuracy)
    per_year = sales.groupBy(F.year("txn_date").alias("year")).agg(q.alias("_q"))
    return per_year.select(
        "year",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def heavy_customers(accepted: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all accepted lines, with their line counts.

    The per-customer counts are a partial (map-side combined) aggregation, so
    a customer holding a large share of the lines is summed in parallel; the
    total is a scalar subquery, and the counts are exact, which is within any
    error bound asked of an estimate.
    """
    total = accepted.agg(F.count(F.lit(1))).scalar()
    counts = accepted.groupBy("customer_name").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= total * F.lit(share))
