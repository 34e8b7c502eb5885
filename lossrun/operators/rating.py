"""Rating the whole book at once: relativities of customers, lines and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 2e-4  # the most that a line or year may still change in a round
MOST_ROUNDS = 500


def capped_postings(experience: DataFrame, most: int = 250_000) -> DataFrame:
    """Postings whose claims count as ``most`` at most."""
    claims = F.when(F.col("incclaims") > most, F.lit(most)).otherwise(F.col("incclaims")).cast("decimal(18,2)")
    return experience.withColumn("incclaims", claims)


def rating_relativities(book: DataFrame) -> DataFrame:
    """How far the claims of each customer, line and year lie above or below the
    book: kind ('customer', 'line', 'year'), level, earned_premium,
    incurred_claims, relativity.

    ``book`` is the whole-book experience by customer. A cell is one customer, line
    and year; cells without positive premium or with negative claims are left out.
    A cell's expected claims are its premium times the book's loss ratio times the
    relativities of its three levels. These are balanced in turn until the expected
    claims of every level equal the actual ones, within 0.1%. Only the table of
    lines by years is shuffled in a round: the cells stay where their customer is.
    Line and year relativities, weighted by premium, average 1.
    """
    cells = book.groupBy("grpuid", "lob", "expyr").agg(F.sum("earned_premium").alias("premium"), F.sum("incurred_claims").alias("claims"))
    cells = cells.where("premium > 0 AND claims >= 0").withColumn("weight", F.col("premium").cast("double"))
    cells = cells.repartition("grpuid").sortWithinPartitions("grpuid").checkpoint()

    def summed(level: str) -> DataFrame:
        return cells.groupBy(level).agg(F.sum("premium").alias("premium"), F.sum("claims").alias("claims"))

    over = lambda level: Window.partitionBy(level)
    actual = F.col("claims").cast("double")
    rates = cells.groupBy("lob", "expyr").agg(F.sum("claims").alias("claims"), F.sum("weight").alias("weight"))
    rates = rates.select(
        "lob", "expyr", "weight", F.sum(actual).over(over("lob")).alias("of_line"), F.sum(actual).over(over("expyr")).alias("of_year"),
        F.lit(1.0).alias("line"), F.lit(1.0).alias("year"),
    ).checkpoint()

    def rated(rates: DataFrame) -> DataFrame:
        """Cells with their line's and year's rate and their customer's relativity,
        which balances the customer. The rates, one per line and year, go to the cells."""
        with_rate = cells.join(F.broadcast(rates.select("lob", "expyr", (F.col("line") * F.col("year")).alias("rate"))), ["lob", "expyr"])
        own = over("grpuid")
        return with_rate.withColumn("customer", F.coalesce(F.try_divide(F.sum(actual).over(own), F.sum(F.col("weight") * F.col("rate")).over(own)), F.lit(0.0)))

    for _ in range(MOST_ROUNDS):
        exposed = rated(rates).groupBy("lob", "expyr").agg(F.sum(F.col("weight") * F.col("customer")).alias("exposed"))
        balanced = lambda level, total, other: F.coalesce(F.try_divide(total, F.sum(F.col("exposed") * F.col(other)).over(over(level))), F.lit(0.0))
        step = rates.withColumnsRenamed({"line": "old_line", "year": "old_year"}).join(exposed, ["lob", "expyr"])
        step = step.withColumn("line", balanced("lob", F.col("of_line"), "old_year")).withColumn("year", balanced("expyr", F.col("of_year"), "line"))
        step = step.checkpoint()
        change = lambda name: F.coalesce(F.max(F.abs(F.try_divide(F.col(name), F.col(f"old_{name}")) - 1)), F.lit(0.0))
        rates = step.select(*rates.columns)
        if sum(step.where("line > 0 AND year > 0").agg(change("line"), change("year")).first()) < TOLERANCE:
            break
    else:
        raise RuntimeError(f"relativities did not settle in {MOST_ROUNDS} rounds")

    mean = lambda name: F.coalesce(F.sum(F.col("weight") * F.col(name)) / F.sum("weight"), F.lit(0.0))
    line_mean, year_mean = rates.agg(mean("line"), mean("year")).first()
    ratio = cells.agg(F.try_divide(F.sum(actual), F.sum("weight"))).first()[0] or 1.0
    level = lambda kind, name, table: table.select(
        F.lit(kind).alias("kind"),
        F.col(name).cast("string").alias("level"),
        F.col("premium").cast("decimal(38,2)").alias("earned_premium"),
        F.col("claims").cast("decimal(38,2)").alias("incurred_claims"),
        "relativity",
    )
    part = lambda name, key, by: rates.groupBy(key).agg((F.first(name) / (by or 1.0)).alias("relativity"))
    customers = rated(rates).groupBy("grpuid").agg((F.first("customer") * (line_mean * year_mean / ratio)).alias("relativity"))
    return (
        level("customer", "grpuid", summed("grpuid").join(customers, "grpuid"))
        .unionAll(level("line", "lob", summed("lob").join(part("line", "lob", line_mean), "lob")))
        .unionAll(level("year", "expyr", summed("expyr").join(part("year", "expyr", year_mean), "expyr")))
    )
