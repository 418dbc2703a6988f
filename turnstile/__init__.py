"""turnstile: multi-tenant membership analytics and table maintenance on Spark.

``sources`` reads and writes the platform's tables, ``functions`` holds the
clock and text expressions, ``operators`` the reports and jobs as DataFrame
functions, ``plans`` runnable ``(spark, root)`` versions with default
parameters, and ``streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
