"""tillcast: retail demand analytics as Spark jobs.

Point-of-sale lines and daily store history are rolled up into daily series,
turned into lag and rolling features, scored for anomalies, forecast with a
seasonal model and a recurrent sequence model, and summarised into inventory
and dashboard reports. Every operator is a DataFrame -> DataFrame function
that processes all stores and products in one distributed job.
"""

__version__ = "0.1.0"
