"""stationstats: daily weather-station analytics on Spark.

The package ingests landed JSON and raw Parquet from two station providers,
cleans and harmonises them into typed station and observation tables, and
computes network coverage, climographs, yearly series, rankings, extreme
condition counts, long-term trends and kriged map surfaces.

Every operator takes DataFrames and returns a DataFrame; none triggers an
action.  The jobs in :mod:`stationstats.plans` read a folder of tables, run an
operator chain over every station at once and publish the result.
"""

__version__ = "0.1.0"
