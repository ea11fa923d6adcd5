"""gridlens: building-energy portfolio analytics on Apache Spark.

Every operator is a plain function from DataFrames to a DataFrame that works on
the whole portfolio at once. None loops over buildings or brings readings to the
driver; some store an intermediate table first, so that it is computed once.
"""

__version__ = "0.1.0"
