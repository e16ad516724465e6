"""lodestar: customer, product and experiment analytics as Spark DataFrame jobs.

The package is organised by role:

- ``sources``: table readers with declared schemas and table writers.
- ``functions``: reusable column expressions, distributed ranking and quantile
  helpers, and the small numeric routines (distribution tails) that run on
  aggregated rows only.
- ``operators``: DataFrame-to-DataFrame building blocks (profiling, outliers,
  missing values, encoding, statistical tests, segmentation, recommenders,
  neighbour search, models, evaluation, clustering).
- ``plans``: end-to-end jobs that read the tables from a folder and return
  the result DataFrame, one per analytics question.
- ``streaming``: incremental versions of batch aggregates.
"""

__version__ = "0.1.0"
