"""Jobs: read the stored tables under a location, run operators, return or write results.

Each report function takes ``(spark, location)`` where ``location`` is the folder that
holds one Parquet table per name, and returns a DataFrame without running it.
"""
