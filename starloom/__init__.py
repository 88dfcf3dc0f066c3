"""starloom: a retail warehouse on Spark DataFrames.

Raw customer, product and order-line feeds are cleaned (bronze to silver),
loaded into a star schema (type 1 customer dimension, type 2 product
dimension, order-line fact) and reported on.  Every step is a lazy
``DataFrame -> DataFrame`` function built from Spark's own operators, so
Catalyst plans, prunes and pushes down the whole chain.

Layout:

* ``functions``  column expressions (text cleaning, parsing, codes, bands)
* ``sources``    feed readers, the country lookup, snapshot tables, exports
* ``operators``  cleaning, categories, slowly changing dimensions, facts, ranking
* ``plans``      the named jobs and reports, each ``(spark, bronze_root) -> DataFrame``
* ``streaming``  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
