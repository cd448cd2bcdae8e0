"""eventlens: clickstream, ad-click and sensor analytics on Spark.

The library is a set of functions from DataFrames to DataFrames, plus jobs
that read the raw tables from a folder, run an analysis and return the result.

Layout:

* ``sources``   - table loading, file formats, JDBC, warehouse tables,
                  a Python stream source.
* ``sinks``     - text, CSV, sequence-file, JDBC and connector sinks.
* ``functions`` - shared column expressions (JVM-style splitting, string
                  hash, decimal text, time helpers).
* ``operators`` - ingest parsers and relational building blocks
                  (joins, aggregations, ordered/running operators, layout).
* ``streaming`` - Structured Streaming runners and stateful processors.
* ``plans``     - end-to-end jobs, one function per analysis taking
                  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
