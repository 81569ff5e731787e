"""shopsignal: retail sales and customer-support analytics on Apache Spark.

The library moves order lines and support messages from CSV exports and message
topics into bronze, silver and gold tables, labels every message by product,
complaint type and sentiment with native Spark expressions, and serves the
comparison of sales with complaints, plus sales, customer and support reports.

Layout:

* ``sources``   -- reading and writing CSV exports, topics and tables.
* ``functions`` -- ``Column -> Column`` building blocks (dates, numbers, text rules).
* ``operators`` -- ``DataFrame -> DataFrame`` transformations.
* ``plans``     -- named jobs and queries that wire sources to operators.
* ``streaming`` -- Structured Streaming versions of the ingest and gold jobs.
"""

__version__ = "0.1.0"
