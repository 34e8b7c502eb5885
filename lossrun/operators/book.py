"""Whole-book figures for renewals and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def credible_loss_ratio(book: DataFrame) -> DataFrame:
    """Each customer's loss ratio per line, drawn towards the line's by how
    credible its experience is (Buhlmann-Straub credibility, premium as weight).

    ``book`` is the whole-book experience by customer. A cell is one customer,
    line and year with positive premium. How far a customer's years scatter
    around its own ratio is noise; how far customers scatter around the line's
    beyond that noise is real difference, and earns credibility. Without
    measurable noise or difference, every customer gets the line's ratio.
    """
    own = Window.partitionBy("grpuid", "lob")
    cells = book.groupBy("grpuid", "lob", "expyr").agg(F.sum("earned_premium").alias("premium"), F.sum("incurred_claims").alias("claims"))
    cells = cells.where("premium > 0").withColumn("w", F.col("premium").cast("double")).withColumn("c", F.col("claims").cast("double"))
    cells = cells.withColumn("x", F.sum("c").over(own) / F.sum("w").over(own))
    customers = cells.groupBy("grpuid", "lob").agg(
        F.sum("premium").cast("decimal(38,2)").alias("earned_premium"),
        F.sum("w").alias("w"),
        F.sum("c").alias("c"),
        F.first("x").alias("x"),
        F.count("*").alias("cells"),
        F.sum(F.col("w") * F.pow(F.col("c") / F.col("w") - F.col("x"), 2)).alias("noise"),
    )
    lines = customers.groupBy("lob").agg(
        F.sum("cells").alias("n"),
        F.count("*").alias("k"),
        F.sum("w").alias("t"),
        (F.sum("c") / F.sum("w")).alias("m"),
        F.sum("noise").alias("noise"),
        F.sum(F.col("w") * F.col("w")).alias("squares"),
    )
    same_line = F.col("lob").eqNullSafe(F.col("_lob"))
    keyed = lambda df: df.withColumnRenamed("lob", "_lob")
    spread = customers.drop("noise").join(keyed(lines.select("lob", "m")), same_line).groupBy("lob")
    lines = lines.join(keyed(spread.agg(F.sum(F.col("w") * F.pow(F.col("x") - F.col("m"), 2)).alias("spread"))), same_line).drop("_lob")
    measurable = (F.col("k") > 1) & (F.col("n") > F.col("k"))
    v = F.when(measurable, F.try_divide("noise", F.col("n") - F.col("k")))
    lines = lines.withColumn("v", v)
    a = F.try_divide(F.col("spread") - (F.col("k") - 1) * F.col("v"), F.col("t") - F.col("squares") / F.col("t"))
    lines = lines.select("lob", "m", "v", F.greatest(F.coalesce(F.when(measurable, a), F.lit(0.0)), F.lit(0.0)).alias("a"))
    credibility = F.when(F.col("a") > 0, F.col("a") * F.col("w") / (F.col("a") * F.col("w") + F.col("v"))).otherwise(0.0)
    rated = customers.join(keyed(lines), same_line).drop("_lob").withColumn("credibility", credibility)
    means = rated.groupBy("lob").agg(
        F.coalesce(F.try_divide(F.sum(F.col("credibility") * F.col("x")), F.sum("credibility")), F.first("m")).alias("line_ratio")
    )
    z = F.col("credibility")
    return rated.join(keyed(means), same_line).select(
        "grpuid",
        "lob",
        "earned_premium",
        F.col("x").alias("loss_ratio"),
        "credibility",
        "line_ratio",
        (z * F.col("x") + (1 - z) * F.col("line_ratio")).alias("credible_ratio"),
    )


def book_tie_out(xref: DataFrame, experience: DataFrame, book: DataFrame) -> DataFrame:
    """Per line, year and measure, how the source postings lead to the book:
    book = source - unmapped - unlabelled + repeated.

    unmapped: on numbers that no cross-reference row carries; unlabelled: mapped
    but without line code or description; repeated: counted again for each
    further row that lists the number.
    """
    wide = "decimal(38,2)"
    listed = xref.groupBy("grpnum").agg(F.count("*").alias("times"))
    labelled = (F.col("lob").isNotNull() & F.col("lobdesc").isNotNull()).alias("labelled")
    facts = experience.groupBy("grpnum", "lob", "expyr", labelled).agg(F.sum("earnedprem").alias("premium"), F.sum("incclaims").alias("claims"))
    measures = facts.join(listed, "grpnum", "left").unpivot(
        ["lob", "expyr", "labelled", "times"], ["premium", "claims"], "measure", "amount"
    )
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(wide)
    mapped, amount = F.col("times").isNotNull(), F.col("amount")
    sources = measures.groupBy("lob", "expyr", "measure").agg(
        total("amount").alias("source"),
        total(F.when(~mapped, amount)).alias("unmapped"),
        total(F.when(mapped & ~F.col("labelled"), amount)).alias("unlabelled"),
        total(F.when(mapped & F.col("labelled"), amount * (F.col("times") - 1).cast("decimal(10,0)"))).alias("repeated"),
    )
    booked = (
        book.groupBy("lob", "expyr")
        .agg(total("earned_premium").alias("premium"), total("incurred_claims").alias("claims"))
        .unpivot(["lob", "expyr"], ["premium", "claims"], "measure", "book")
    )
    return sources.join(booked, ["lob", "expyr", "measure"], "left").select(
        "lob", "expyr", "measure", "source", "unmapped", "unlabelled", "repeated", F.coalesce("book", F.lit(0)).cast(wide).alias("book")
    )


def benefit_use_vs_book(totals: DataFrame, threshold: int = 5, other_label: str = "Other") -> DataFrame:
    """Each customer's named benefit counts beside what the rest of the book leads
    to expect: book_share is the benefit's part of the line's usage among all other
    customers, expected the customer's line usage times that, ratio the count over
    expected. Values without a divisor are NULL.

    ``totals`` are book totals by customer. The whole book's usage per line and
    benefit is a small table, so only it is joined; the customer's own part is then
    taken out.
    """
    own = totals.groupBy("grpuid", "lob", "benefitdescription").agg(F.sum("utilization").alias("utilization"))
    lines = own.groupBy("grpuid", "lob").agg(F.sum("utilization").alias("line_total"))
    book_lines = lines.groupBy("lob").agg(F.sum("line_total").alias("book_line"))
    book = own.groupBy("lob", "benefitdescription").agg(F.sum("utilization").alias("book_benefit")).join(book_lines, "lob")
    named = own.where((F.col("utilization") >= threshold) & (F.col("benefitdescription") != other_label))
    share = F.try_divide((F.col("book_benefit") - F.col("utilization")).cast("double"), (F.col("book_line") - F.col("line_total")).cast("double"))
    expected = F.col("line_total") * F.col("book_share")
    return (
        named.join(lines, ["grpuid", "lob"])
        .join(book, ["lob", "benefitdescription"])
        .withColumn("book_share", share)
        .withColumn("expected", expected)
        .select("grpuid", "lob", "benefitdescription", "utilization", "book_share", "expected", F.try_divide(F.col("utilization").cast("double"), "expected").alias("ratio"))
    )
