"""ledgerspark: sales and royalty reporting on Apache Spark.

The package turns raw order, product, customer and book-royalty tables into
reports: author earnings with the unallocated remainder, the top customers per
seller region and year, each customer's least-bought product, and the largest
and smallest buyers of each category's top product.  Every report is a lazy
Spark DataFrame built from reusable operators, so Catalyst plans, prunes and
pushes down the whole report before anything runs.

Layout:

* ``sources``   - declared schemas, table loading, exports and the JDBC reader
* ``functions`` - column expressions (money, text keys, calendar)
* ``operators`` - reusable DataFrame operators (latest version, group leaders,
  ordered string aggregation, pivots, sketches, graph labels, ranking)
* ``plans``     - the reports and analytics, as functions of DataFrames
* ``streaming`` - Structured Streaming jobs and the merge-on-read orders table
* ``jobs``      - one function per query taking ``(spark, source_path)``
"""

__version__ = "0.1.0"
