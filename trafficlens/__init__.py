"""trafficlens: traffic time-series preparation, forecasting and anomaly detection on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes with
``df.transform``. Series are long tables ``(keys..., ts, value)``; fitted models
are ordinary tables. Jobs in :mod:`trafficlens.plans` wire the operators into the
batch pipelines, and :mod:`trafficlens.streaming` runs the same logic on
Structured Streaming.
"""

__version__ = "0.1.0"
