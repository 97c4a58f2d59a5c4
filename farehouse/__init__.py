"""farehouse: a Spark-native warehouse for daily travel-booking exports.

Daily JSON export files become stage tables, cleaned staging views, incremental
dimensions, type 2 histories, a star schema (calendar, bridges, booking fact),
daily and monthly marts, KPIs and data-quality checks.  Every step is a plain
function from DataFrames to DataFrames built from Spark's own functions, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
