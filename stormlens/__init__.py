"""stormlens: relate timestamped incidents to the weather observed when they happened.

The library is a set of DataFrame-in, DataFrame-out operators on Spark SQL and MLlib:

* ``sources``   read the raw feeds (Parquet or CSV text) with declared schemas and write tables.
* ``functions`` build column expressions: time parsing, hourly slots, weather code flags, buckets.
* ``operators`` clean both feeds, align them on hourly slots, count, rank, fit and score models.
* ``plans``     whole jobs with input and output locations, and one function per named query.
* ``streaming`` the same cleaning, counting and lookups as Structured Streaming queries.
"""

__version__ = "0.1.0"
