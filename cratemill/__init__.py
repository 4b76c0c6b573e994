"""Spark jobs that turn a crawled music catalog into clean tables and sound profiles.

The package is layered, and each layer depends only on those listed before it:

* ``functions``: column expressions.
* ``sources``: readers, writers and persisted tables.
* ``operators``: DataFrame transformations.
* ``plans`` and ``streaming``: runnable jobs that take a SparkSession and directory paths.
"""

__version__ = "0.1.0"
