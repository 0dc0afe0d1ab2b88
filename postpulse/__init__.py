"""Topic tracking and sentiment analytics for short social posts, on Apache Spark.

``functions`` builds column expressions, ``operators`` and ``learning`` provide DataFrame transformations,
``sources`` handles I/O, ``streaming`` contains the long-running jobs, and ``plans`` combines them into named
queries over a directory of tables.
"""

__version__ = "0.2.0"
