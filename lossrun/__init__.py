"""Group-insurance experience and utilization reporting on Apache Spark.

Report requests arrive as JSON manifests. Every request of every manifest is a
row of a DataFrame, so a whole batch of requests is resolved, joined to the
premium, claim and benefit-usage facts, summed, formatted and logged by a fixed
number of Spark jobs, however many requests the batch holds.

Subpackages:

* ``sources``   - reading the source tables, manifests and inline report documents
* ``functions`` - column expressions (name cleaning, money and ratio text, slugs)
* ``operators`` - DataFrame transforms: requests, identity, experience, utilization,
  audits and quantiles
* ``plans``     - compositions: the batch run, run log, report documents, HTML
* ``sinks``     - writers for documents, run logs and materialized totals
* ``streaming`` - Structured Streaming forms of the batch run and the totals
* ``jobs``      - one function per named query, taking ``(spark, source_dir)``
"""

from lossrun.settings import ReportSettings

__all__ = ["ReportSettings"]
