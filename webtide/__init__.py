"""webtide: web traffic, message-topic and pointer-event analytics on Spark.

The package is organised by role:

* ``functions``  - Column -> Column building blocks (URL cleaning, tokens, rounding).
* ``sources``    - readers and writers: tables, file-backed or Kafka topics, Avro,
                   JSON Lines, CSV, workbooks.
* ``operators``  - DataFrame -> DataFrame operators (visits, path trees, blocklists,
                   attribute profiles, pair matching, timing logs).
* ``streaming``  - Structured Streaming jobs (per-batch and running counts, stop
                   rules, decoding streams into tables).
* ``ml``         - feature encoding and scaling, kernel PCA, kernel regression,
                   nearest-neighbour voting, tuning.
* ``plans``      - end-to-end jobs over a folder of tables, one function per job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml"]
