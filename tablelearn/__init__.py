"""tablelearn: DataFrame-in, DataFrame-out analytics and learning on Spark.

Subpackages
-----------
functions   Column expressions: validity checks, vector math, keyed randomness,
            UTC time parts and text cleaning.
sources     Table loading, text-line parsers with quarantine, and generators.
operators   Reusable distributed operators: keyed aggregation, row indexing,
            sampling, joins, matrices, statistics, linear algebra, itemset
            mining, model training and external pipes.
plans       The named jobs: each takes ``(spark, data_dir)`` and returns a
            DataFrame built from the tables in ``data_dir``.
streaming   Structured Streaming jobs over the ratings table.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so executors need not install it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
