"""Transit-time analytics for hospital patient transport, built on Spark.

The library turns a log of transport status events into travel-time
estimates for every ordered pair of departments: it cleans and enriches
the events, assembles them into timed trips, averages well-observed
pairs, fills the gaps with distributed shortest paths, applies
end-location rules, reports data-quality diagnostics and fits regression
models of trip duration.  Every step is a function over Spark
DataFrames, so the work is planned by Catalyst and runs on executors.
"""

__version__ = "0.1.0"
