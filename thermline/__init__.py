"""thermline: sensor-reading and word-count analytics as Spark DataFrame jobs.

The package is organised by what a data team touches:

* ``functions`` - column expressions (Java-compatible line splitting, number
  parsing and double formatting, UTF-16 lengths).
* ``operators`` - ``DataFrame -> DataFrame`` transformations: parsing, routing,
  rolling and keyed aggregates, time and count windows, watermarks and late
  data, partitioning, and the user-function surfaces.
* ``sources`` / ``sinks`` - readers for tables, landing folders, text files and
  broker-layout archives; writers for text, broker topics and JDBC upserts.
* ``streaming`` - Structured Streaming forms of the stateful operators and the
  end-to-end streaming jobs (ingest, relays, running counts, upserts).
* ``plans`` - named jobs over a folder of tables, one per published query.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
