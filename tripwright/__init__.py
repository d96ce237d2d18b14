"""tripwright: trip-record analytics on Apache Spark.

A library of composable DataFrame operators for monthly taxi-trip files:
drift-tolerant scans, typed cleaning, zone enrichment, reports, data-quality
checks, curated and report sinks, streaming ingest and a few models. Every
operator builds a lazy Spark plan; nothing collects trips to the driver.
"""

__all__ = ["schema"]
