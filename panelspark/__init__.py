"""panelspark: point-in-time asset-pricing panels, portfolio sorts, fund
performance studies and walk-forward return models as Spark DataFrame jobs.

Modules:

- ``sources``: schema-checked readers for the raw vendor tables and writers
  for panels, result tables and model inputs.
- ``functions``: column expressions (period keys, return parsing, accounting
  ratios) that stay inside Spark's generated code.
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, interval
  and as-of joins, calendar windows, quantile buckets, portfolio statistics,
  regressions, diagnostics).
- ``models``: walk-forward folds and distributed estimators (penalised linear
  models, principal components and partial least squares from Gram matrices,
  tree ensembles, a feed-forward network) plus Shapley attributions.
- ``plans``: the named end-to-end jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
- ``streaming``: a Structured Streaming upsert of the daily quote feed.
"""

__all__ = ["session"]
