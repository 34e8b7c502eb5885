"""Book-wide distributions that place one customer among its peers.

Quantiles use Spark's ``percentile_approx`` (a mergeable sketch with partial
aggregation), with accuracy 10,000: the returned value's rank is within 0.01%
of the requested one, far inside the 1% the peer comparison needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.functions.formats import loss_ratio

ACCURACY = 10000


def _quantile_rows(df: DataFrame, keys: list[str], value: str, qs: Sequence[float], dtype: str) -> DataFrame:
    probs = F.array(*[F.lit(float(q)) for q in qs])
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(value, probs, ACCURACY).alias("values"),
        F.count(F.lit(1)).alias("n_customers"),
    )
    return agg.select(
        *keys,
        F.posexplode("values").alias("i", "value"),
        "n_customers",
    ).select(
        *keys,
        F.element_at(probs, F.col("i") + 1).alias("q"),
        F.col("value").cast(dtype).alias("value"),
        "n_customers",
    )


def loss_ratio_quantiles(book: DataFrame, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Per (lob, expyr), quantiles of customer loss ratios.

    ``book`` is the whole-book experience by customer; it is summed per
    (grpuid, lob, expyr) over descriptions, and customers with zero premium
    are left out.
    """
    per_customer = (
        book.where(F.col("lob").isNotNull())
        .groupBy("grpuid", "lob", "expyr")
        .agg(F.sum("earned_premium").alias("p"), F.sum("incurred_claims").alias("c"))
        .where(F.col("p") != 0)
        .withColumn("ratio", loss_ratio(F.col("p"), F.col("c")))
    )
    return _quantile_rows(per_customer, ["lob", "expyr"], "ratio", qs, "double")


def benefit_usage_quantiles(book_totals: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per lob, quantiles of each customer's total benefit usage."""
    per_customer = (
        book_totals.where(F.col("lob").isNotNull())
        .groupBy("grpuid", "lob")
        .agg(F.sum("utilization").alias("total"))
    )
    return _quantile_rows(per_customer, ["lob"], "total", qs, "bigint")
