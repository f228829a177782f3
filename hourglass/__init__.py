"""hourglass: regression and anomaly analytics for time-ordered station tables on Spark.

The package turns hourly sensor-style feeds into daily series, profiles and repairs
them, builds design matrices, fits and evaluates regression models with
time-ordered validation, runs regression diagnostics and finds unusual days with
an isolation forest.  Every operator takes and returns Spark DataFrames and works
on many series (stations) at once.
"""

__version__ = "0.1.0"
