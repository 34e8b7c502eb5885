import json
import os

import pytest

from lossrun.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="lossrun-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


XREF_COLS = "system string, grpnum string, grpuid bigint, prmsystem string, prmgrpnum string, prmgrpname string"
EXP_COLS = (
    "grpnum string, lob string, lobdesc string, expyr int, earnedprem decimal(18,2), incclaims decimal(18,2), "
    "incurred_date date, inforce_certs bigint"
)
UTIL_COLS = "grpnum string, lob string, lobdesc string, benefitdescription string, utilization bigint"
LOG_COLS = "grplist string, runts timestamp_ntz, username string"
MANIFEST_COLS = "manifest_id bigint, received_at timestamp_ntz, uploaded_by string, body string"


class Tables:
    """Builds a small source folder (one Parquet table per name) for a test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)

    def write(self, xref=(), experience=(), utilization=(), log=(), manifests=(), inline=()):
        import datetime as dt

        specs = {
            "group_xref": (XREF_COLS, list(xref)),
            "experience": (EXP_COLS, list(experience)),
            "utilization": (UTIL_COLS, list(utilization)),
            "utilization_log": (LOG_COLS, list(log)),
            "manifests": (
                MANIFEST_COLS,
                [
                    (i + 1, dt.datetime(2026, 7, 1, 9, 15, 0), "tester", b if isinstance(b, str) else json.dumps(b))
                    for i, b in enumerate(manifests)
                ],
            ),
            "inline_reports": (
                "doc_id bigint, body string",
                [(i + 1, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(inline)],
            ),
        }
        for name, (schema, rows) in specs.items():
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self.folder


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, tmp_path / "src")


def batch(*requests):
    """A manifest body holding the given requests."""
    return {"postgres": False, "batchdata": list(requests)}
