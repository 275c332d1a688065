"""tessera: table exploration, cleaning and classical machine learning on Spark DataFrames.

Every public function either takes a DataFrame and returns a lazy DataFrame, or trains a Spark ML
model and returns it. Nothing moves table rows through the Python driver; only model-sized results
(centres, coefficients, a dozen tuning scores) are collected.

Subpackages:

* ``sources``   - readers for parquet tables and delimited text, and the typed-table sink.
* ``functions`` - column expressions shared by the operators (safe ratios, strict recodes, hashes).
* ``operators`` - table operators: profiling, version reduction, cleaning, list exercises,
  feature preparation, clustering, supervised models, tuning, metrics and merges.
* ``plans``     - the named jobs over the stock, flower, bank, wholesale and list tables.
* ``streaming`` - incremental versions of the bar and bank jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
