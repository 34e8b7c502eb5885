"""Fixed schemas of the source tables and of the parsed request rows."""

from __future__ import annotations

from pyspark.sql import types as T

GROUP_XREF = T.StructType(
    [
        T.StructField("system", T.StringType()),
        T.StructField("grpnum", T.StringType()),
        T.StructField("grpuid", T.LongType()),
        T.StructField("prmsystem", T.StringType()),
        T.StructField("prmgrpnum", T.StringType()),
        T.StructField("prmgrpname", T.StringType()),
    ]
)

EXPERIENCE = T.StructType(
    [
        T.StructField("grpnum", T.StringType()),
        T.StructField("lob", T.StringType()),
        T.StructField("lobdesc", T.StringType()),
        T.StructField("expyr", T.IntegerType()),
        T.StructField("earnedprem", T.DecimalType(18, 2)),
        T.StructField("incclaims", T.DecimalType(18, 2)),
        T.StructField("incurred_date", T.DateType()),
        T.StructField("inforce_certs", T.LongType()),
    ]
)

# Only these experience columns are required; the last two feed the legacy
# group-and-date aggregate and are NULL when a source lacks them.
EXPERIENCE_REQUIRED = ("grpnum", "lob", "lobdesc", "expyr", "earnedprem", "incclaims")

UTILIZATION = T.StructType(
    [
        T.StructField("grpnum", T.StringType()),
        T.StructField("lob", T.StringType()),
        T.StructField("lobdesc", T.StringType()),
        T.StructField("benefitdescription", T.StringType()),
        T.StructField("utilization", T.LongType()),
    ]
)

UTILIZATION_LOG = T.StructType(
    [
        T.StructField("grplist", T.StringType()),
        T.StructField("runts", T.TimestampNTZType()),
        T.StructField("username", T.StringType()),
    ]
)

MANIFESTS = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("uploaded_by", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

INLINE_REPORTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "group_xref": (GROUP_XREF, tuple(f.name for f in GROUP_XREF.fields)),
    "experience": (EXPERIENCE, EXPERIENCE_REQUIRED),
    "utilization": (UTILIZATION, tuple(f.name for f in UTILIZATION.fields)),
    "utilization_log": (UTILIZATION_LOG, tuple(f.name for f in UTILIZATION_LOG.fields)),
    "manifests": (MANIFESTS, tuple(f.name for f in MANIFESTS.fields)),
    "inline_reports": (INLINE_REPORTS, tuple(f.name for f in INLINE_REPORTS.fields)),
}

# Key columns of a request and of a report.
REQUEST_KEY = ["manifest_id", "set_id"]
REPORT_KEY = ["manifest_id", "set_id", "report_id"]
CONSOLIDATED = -1
