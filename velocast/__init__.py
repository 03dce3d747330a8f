"""velocast: bike-share trip preparation and duration modelling on Spark.

The package is organised by kind of work:

* ``sources``   - reading trip tables, parsing raw CSV export lines, CSV sinks.
* ``functions`` - column expressions (calendar parts, rider codes, geodesic distance).
* ``operators`` - DataFrame operators (projection, alignment, statistics, split, metrics).
* ``plans``     - fitted preparation pipelines, regressors and the end-to-end jobs.
* ``streaming`` - Structured Streaming ingestion, preparation and scoring of the trip feed.
* ``queries``   - one callable per named query, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
