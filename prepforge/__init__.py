"""prepforge: profile raw tables and prepare them for machine learning on Spark.

The library is organised by what the code does:

- ``functions``: column kinds, missing-value tests, moments, exact and approximate
  quantiles, seeded hashing and distributed ranking helpers.
- ``operators``: profiling reports, imputation, outlier treatment, encoding, scaling,
  dimensionality reduction, class balancing and quality scoring, each a function from
  ``DataFrame`` to ``DataFrame`` (plus small fitted parameter objects for the stages
  that change data).
- ``sources``: reading tables, parsing raw CSV records, writing and reading CSV folders.
- ``plans``: strategy maps, recommendations, fitted recipes (save, load, apply) and
  whole-table preparation that chains the stages.
- ``streaming``: Structured Streaming versions of the profile counters, the CSV
  ingester and the frozen recipe.
- ``jobs``: ready-made jobs over the project's tables, each taking
  ``(spark, tables_dir)`` and returning a ``DataFrame``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
