"""spendcast: customer-value analytics on Spark.

The package turns retail invoice lines into a per-customer training table
(recency, tenure, invoice count, spend, mean line spend and the spend of the
following months), fits and compares regression models on it with Spark ML,
and places customers in quartile value tiers with a suggested action.

Layout:

- ``functions``: column expressions (cleaning rules, wall-clock time maths,
  text-cell parsing, tier label matching).
- ``sources``: declared schemas, table readers, worksheet typing, export
  ingestion and the CSV/model sinks.
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, anchors,
  features, quantiles, tiers, split, models, metrics, sketches).
- ``plans``: whole jobs over a folder of tables, one function per job.
- ``streaming``: Structured Streaming versions of the cleaning and
  aggregation jobs.
- ``cli``: run one job from the command line and write its result.
"""

__version__ = "0.1.0"
