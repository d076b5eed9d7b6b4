"""larkspur: PySpark analytics for a film catalogue, landed text and sensor streams.

Every public function builds a lazy Spark DataFrame or Column from built-in
Spark SQL expressions, so Catalyst can push filters into scans, prune columns
and plan partial aggregation.  Sub-packages:

* ``functions``  - Column expressions (missing-value tests, tokenizer, exact
  rounding, sensor payload decoding).
* ``sources``    - table, CSV, text-file and message-envelope readers/writers.
* ``operators``  - reusable DataFrame operators (cleaning, profiling, grouping,
  ranking, word counting, keyed-store upserts).
* ``plans``      - the catalogue, text and sensor jobs written over DataFrames.
* ``streaming``  - Structured Streaming versions of the ingest jobs.
* ``jobs``       - runnable entry points that read a folder of tables.
"""

__version__ = "0.1.0"
