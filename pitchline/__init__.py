"""pitchline: tournament and match analytics as lazy Spark DataFrame operators.

Layers:

* ``sources``   - typed readers (Parquet, CSV bound by header name) and sinks
                  (overwrite, schema-merging overwrite, key upsert, catalog publish).
* ``functions`` - column expressions: exact half-up ratios, flags, bands, labels.
* ``operators`` - DataFrame -> DataFrame building blocks: lineage, conform, team
                  perspectives, skew-safe trailing windows, marts, quality checks,
                  model workflow.
* ``plans``     - layered jobs (bronze -> silver -> gold) and one entry point per
                  published result, each taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming ingest, upsert and de-duplication.
"""

__version__ = "0.1.0"
