"""sluice: Spark jobs that turn a daily game-catalog feed into validated, analysis-ready tables.

Subpackages:

* ``functions`` -- column expressions (list recoding, lenient number parsing, JSON helpers).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (dedup, history, quality checks,
  tag reshaping, graph components).
* ``sources`` -- readers and sinks (landed pages and responses, record dumps, snapshot tables).
* ``plans`` -- the jobs a data team runs, each a function of ``(spark, folder)``.
* ``streaming`` -- Structured Streaming versions of the dump ingest and the gated publish.

``sluice.catalog`` holds everything specific to the game catalog (dictionary, bands, fields).
"""
