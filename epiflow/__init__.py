"""epiflow: health-event analytics on Spark.

Ingests health events from tables, files and broker streams; routes and
archives them; reports distributions, trends and outbreaks; and trains,
evaluates, publishes and retrains anomaly classifiers that score both
tables and live streams.  Everything runs as Spark DataFrame, Spark SQL,
Structured Streaming or MLlib work.
"""

__version__ = "0.1.0"
