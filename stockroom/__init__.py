"""stockroom: inventory analytics on Spark.

A product catalog that stores each product's on-hand balance, a stock-movement
ledger and account tables, processed as Spark DataFrames:

* ``operators``  - DataFrame-in, DataFrame-out reports and set-based changes.
* ``sources``    - table readers with declared schemas, payload parsing, writers, exports.
* ``functions``  - shared column expressions (directions, canonical spellings, filters).
* ``plans``      - runnable jobs of ``(spark, location)`` that read the tables and run an operator.
* ``streaming``  - Structured Streaming jobs that keep balances and daily totals current.
"""

__version__ = "0.1.0"
