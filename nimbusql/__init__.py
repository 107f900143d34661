"""nimbusql: PySpark analytics for operational data.

The library covers four kinds of data work, each as plain functions over
DataFrames so that Catalyst plans the whole job:

* file ETL over landed CSV files: header-aware record parsing, schema
  inference, a Spark catalog view per crawled location, column mappings,
  lossless CSV sinks, partitioned exports and incremental runs;
* keyed tables driven by a request log: bulk put, get and delete, full log
  replay with per-request responses, snapshots, history and diffs;
* time series: fixed-period averages, threshold alarms, probe health
  states, log retention, rollups, gaps, sessions and percentiles;
* inventories: wildcard and tag filters, newest-per-group lookups and list
  enumeration.

Sub-packages: ``sources`` (readers, writers, catalog), ``functions``
(column expressions), ``operators`` (DataFrame to DataFrame transforms),
``streaming`` (Structured Streaming jobs) and ``plans`` (ready-made jobs over
a folder of Parquet tables, one function per job).
"""

__version__ = "0.1.0"
