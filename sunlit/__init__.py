"""sunlit: photovoltaic telemetry analytics on Apache Spark.

Raw sensor messages are validated against a declared contract, windowed per
plant in event time, compared with expected power and classified for thermal,
irradiance and inverter faults.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code serves batch
backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"
