"""Display text of money and loss ratios, as printed in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column) -> Column:
    """'$1,234.50'; a negative amount prints as '$-1,234.50'.

    ``format_number`` rounds half-even on the exact value (decimals exactly,
    doubles by their binary value), which is how the printed figures round.
    A NULL double (missing inline value) prints as '$nan'.
    """
    return F.concat(F.lit("$"), F.coalesce(F.format_number(amount, 2), F.lit("nan")))


def ratio_text(premium: Column, claims: Column, ratio: Column) -> Column:
    """Loss ratio as a percentage with two decimals and thousands separators.

    With zero premium the ratio is undefined and prints by the sign of the
    claims: 'inf%', '-inf%' or 'nan%'.
    """
    return (
        F.when(premium.isNull() | claims.isNull(), F.lit("nan%"))
        .when(premium == 0, F.when(claims > 0, "inf%").when(claims < 0, "-inf%").otherwise("nan%"))
        .otherwise(F.concat(F.format_number(ratio * F.lit(100.0), 2), F.lit("%")))
    )


def loss_ratio(premium: Column, claims: Column) -> Column:
    """Claims over premium, each converted to double first; NULL for zero premium."""
    return F.when(premium != 0, claims.cast("double") / premium.cast("double"))
