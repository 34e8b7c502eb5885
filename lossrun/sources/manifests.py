"""Uploaded batch manifests: parsing bodies into one row per report request.

A manifest body is a JSON object whose ``batchdata`` array lists requests; a
request's position in that array is its ``set_id``. Each request is parsed into
a VARIANT value, so the JSON type of every field can be checked exactly (a bare
string of group numbers versus a list, JSON ``true`` versus the text "true")
without any Python in the scan. A body may be of any length, each request of up
to 128 MB. A body that is not exactly one JSON object, or has no ``batchdata``
array, is quarantined instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.json_text import STRICT, is_json_object


def parse_bodies(manifests: DataFrame) -> DataFrame:
    """Add ``batch``: the batchdata array as ``array<variant>``, NULL when the
    body cannot be read as a batch."""
    manifests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    requests = F.from_json("body", "batchdata array<variant>", STRICT)["batchdata"]
    return manifests.withColumn("batch", F.when(is_json_object("body"), requests))


def _string_field(r: Column, name: str) -> Column:
    """A JSON string field as given; NULL when missing, null or not a string."""
    value = F.variant_get(r, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(r, f"$.{name}", "string"))


def _grpnums(r: Column) -> Column:
    """The group-number list: an array of strings as given, a bare string as a
    one-element list, anything else NULL, also a list with a null."""
    value = F.variant_get(r, "$.grpnums", "variant")
    kind = F.schema_of_variant(value)
    listed = F.try_variant_get(r, "$.grpnums", "array<string>")
    return (
        F.when(kind == "STRING", F.array(F.variant_get(r, "$.grpnums", "string")))
        .when(
            kind.isin("ARRAY<STRING>", "ARRAY<VOID>"),
            F.when(F.forall(listed, lambda number: number.isNotNull()), listed),
        )
        .otherwise(F.lit(None).cast("array<string>"))
    )


def read_requests(manifests: DataFrame) -> DataFrame:
    """One row per request of every readable manifest.

    Columns: manifest_id, set_id, grpnums, fromdate, thrudate, title,
    run_separate, report_type. Values stay as given (untrimmed, unvalidated).
    """
    exploded = parse_bodies(manifests.select("manifest_id", "body")).select(
        "manifest_id", F.posexplode("batch").alias("set_id", "r")
    )
    r = F.col("r")
    run_separate = F.variant_get(r, "$.runSeparate", "variant")
    return exploded.select(
        "manifest_id",
        F.col("set_id").cast("int").alias("set_id"),
        _grpnums(r).alias("grpnums"),
        _string_field(r, "fromdate").alias("fromdate"),
        _string_field(r, "thrudate").alias("thrudate"),
        _string_field(r, "title").alias("title"),
        F.coalesce(
            (F.schema_of_variant(run_separate) == "BOOLEAN")
            & F.variant_get(r, "$.runSeparate", "boolean"),
            F.lit(False),
        ).alias("run_separate"),
        _string_field(r, "reportType").alias("report_type"),
    )


def mark_unreadable(manifests: DataFrame) -> DataFrame:
    """Every manifest with ``unreadable``: whether its body is not a JSON object
    holding a batchdata array."""
    return parse_bodies(manifests).select(
        "manifest_id", "received_at", "uploaded_by", F.col("batch").isNull().alias("unreadable")
    )


def quarantine_manifests(manifests: DataFrame) -> DataFrame:
    """Manifests whose body is not a JSON object holding a batchdata array."""
    return mark_unreadable(manifests).where("unreadable").drop("unreadable")


def duplicate_manifests(manifests: DataFrame) -> DataFrame:
    """Manifests whose body repeats, byte for byte, an earlier (smaller id) one.

    The first id per body is a grouped minimum, so copies of a body uploaded
    many times collapse map-side before the shuffle; bodies compare exactly,
    so JSON that differs only in spacing or escaping is a different body.
    """
    bodies = manifests.select("manifest_id", "body")
    firsts = bodies.groupBy("body").agg(F.min("manifest_id").alias("first_manifest_id"))
    return (
        bodies.join(firsts, "body")
        .where(F.col("manifest_id") > F.col("first_manifest_id"))
        .select("manifest_id", "first_manifest_id")
    )
