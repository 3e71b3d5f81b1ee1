"""axlerate: truck accelerometer and gyroscope analytics on Spark.

Sensor recordings (one CSV per upload, named ``{event_type}_{first timestamp}.csv``)
become a typed sample table; from it the library derives per-sample jerk, one-second
means, per-second jerk and manoeuvre flags, reports and data-quality audits, in batch
or as a Structured Streaming job. Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"
