"""Running report batches as manifests arrive.

Each micro-batch of newly arrived manifests is one batch run against the
customers as they are at that moment and the facts as they were when the stream
started: these are summed per group number once, and every micro-batch reads the
totals. Readers of the outputs take each manifest's latest run, so a micro-batch
replayed after a failure replaces its own outputs and nothing else.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators.experience import presum_experience
from lossrun.operators.utilization import presum_utilization
from lossrun.plans.batch import RUN_LOG_COLUMNS, ReportBatch
from lossrun.plans.run import run_batch
from lossrun.session import shared_dir
from lossrun.settings import ReportSettings
from lossrun.sinks.writers import read_run_log
from lossrun.sources.tables import Sources, conform
from lossrun.streaming.keyed import run_to_end


def process_manifest_stream(
    spark: SparkSession,
    manifests: DataFrame,
    sources: Sources,
    settings: ReportSettings,
    output_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Run every arriving manifest through the batch job; return the stored run log."""
    shared_dir(spark)

    @lru_cache(maxsize=1)
    def totals() -> tuple[DataFrame, DataFrame]:
        return presum_experience(sources.experience).checkpoint(), presum_utilization(sources.utilization).checkpoint()

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        run_batch(ReportBatch(conform(batch, "manifests"), sources, settings, *totals()), output_dir)

    writer = manifests.writeStream.foreachBatch(one_batch)
    run_to_end(writer, checkpoint)
    return read_run_log(spark, f"{output_dir}/run_log", LOG_SCHEMA).select(*RUN_LOG_COLUMNS)


LOG_SCHEMA = (
    "set_id int, report_id int, log_id string, report_key string, report_key_type string, title string, "
    "report_link string, status string, reason string, warning string, batch_stamp string, manifest_id bigint"
)
