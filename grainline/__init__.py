"""grainline: grain-correct analytics for relational business data on Spark.

The package loads typed business extracts (a shop, a bank and a clinic),
validates keys, types and control totals before publishing them, and answers
questions at the right grain with exact decimal money. Every job is a lazy
DataFrame plan, so the same code runs on a laptop fixture or a cluster.

Layout:

- ``datasets``: declarative table specs (schema, grain, keys, domains, comments).
- ``sources``: reading extracts with their declared schema, versioned tables.
- ``functions``: column expressions where Spark's default differs from the
  semantics the data needs (strict text dates, ASCII-only case folding, money).
- ``operators``: reusable relational building blocks (deduplication, skew-safe
  joins, hierarchy resolution, dense ids, measure tables, integrity checks).
- ``plans``: the named jobs, one function per question, taking a SparkSession
  and the folder that holds the tables.
- ``streaming``: Structured Streaming versions of the ledger and of the
  appointment lifecycle state.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
