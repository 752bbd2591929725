"""Named jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

Constants ending in ``_SQL`` state the same result in DuckDB SQL over the
tables registered as views under their names; the tests compare the two.
"""
