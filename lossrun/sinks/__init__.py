"""Writers: report documents, run logs, quarantined uploads and materialized totals.

Every writer is rerun-safe. Outputs are partitioned by the unit a rerun
replaces (a manifest, a batch stamp) and written with dynamic partition
overwrite, so a rerun replaces its own partitions and leaves every other
manifest's files untouched.
"""
