"""silverline: refine monthly raw trip records into clean, labelled, partitioned tables on Spark.

Modules:

* ``spec``: what a clean trip is (required columns, rules, code tables).
* ``functions``: column expressions (period bounds, routing outcome, labels, checksums).
* ``operators``: DataFrame -> DataFrame steps and reports.
* ``sources``: landing, Parquet sinks that replace whole periods, catalog registration.
* ``plans``: end-to-end jobs (full, backfill and monthly ingest runs) and named queries.
* ``streaming``: incremental refinement and streaming failure alarms.
"""

from silverline.spec import TRIPS, RefineSpec

__all__ = ["TRIPS", "RefineSpec"]
