"""stratus: Spark-native ETL and analytics for sales lines, order lines and weather payloads.

Every job is a chain of DataFrame transformations, so the same code runs as a batch job over a
whole table or inside a Structured Streaming query.  Sub-packages:

* ``functions``  - Column -> Column helpers (parsing, rounding, unit and time conversion)
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, pricing, observations, runs)
* ``sources``    - readers (CSV landing folders, Parquet tables, HTTP fetch on executors)
* ``sinks``      - writers (CSV reports, time-stamped snapshots, document archives, keyed tables)
* ``plans``      - the named analytics jobs over the sales, order and weather tables
* ``streaming``  - incremental, checkpointed versions of the jobs
"""

__version__ = "0.1.0"
