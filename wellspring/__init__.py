"""wellspring: Spark-native ETL and analytics for annual water indicators.

Raw portal exports (access, safely managed service, water stress and water
withdrawal) land as text records. The library types and cleans them, keeps the
newest value of every indicator cell, reshapes series, computes changes,
growth, gaps, shares and summary statistics, and publishes catalog tables.
Every job is a DataFrame plan keyed by area, so one run handles any number of
series in parallel.
"""

__version__ = "0.1.0"
