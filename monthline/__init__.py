"""monthline: load, check and analyse periodic indicator time series on Spark.

The package turns landed API replies into typed observation rows, checks their
quality, merges them into a stored fact table with repeatable upserts, and
derives analysis-ready wide tables, year-over-year changes, episodes and
dashboard datasets.  Every operator is a ``DataFrame -> DataFrame`` function so
that plans compose with ``DataFrame.transform``.

Layout:

* ``monthline.sources``   - reading tables, landed replies, snapshot CSVs, the store.
* ``monthline.functions`` - column expressions (parsing, rounding, labels).
* ``monthline.operators`` - relational building blocks.
* ``monthline.plans``     - end-to-end jobs over a folder of tables.
* ``monthline.streaming`` - Structured Streaming forms of the loader and monitors.
"""

__version__ = "0.1.0"
