"""tumbleweed: event-time analytics on sensor readings with PySpark.

Sensor messages arrive as JSON text. tumbleweed decodes them into typed readings, drops the
malformed ones (or keeps them in a quarantine), enriches each reading with its device-type name,
and rolls readings up per tumbling event-time window and type name: mean temperature and exact
median humidity. The same DataFrame operators serve batch tables and Structured Streaming.

Subpackages:

* ``functions`` - column-level building blocks: message decoding, JSON encoding, event-time columns.
* ``operators`` - DataFrame -> DataFrame operators: exact distributed median, windowed rollups,
  changelog reconciliation, dimension maintenance, lateness analysis.
* ``sources``   - readers and writers at the edges: landed topics, parquet tables, JDBC, Kafka.
* ``streaming`` - Structured Streaming jobs: landing, decoding, the watermarked minute rollup.
* ``plans``     - complete jobs that read the tables from a folder and return a result DataFrame.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
