"""gaugeline: SNMP poll results to OpenTelemetry gauges, as Spark jobs.

The package turns a fleet's captured SNMPv2c replies into OTLP gauge points.
It validates device inventories, OID watch lists and metric-name mapping
files, decodes BER datagrams with built-in Spark expressions, settles each
poll's retries, names and converts values, renders OTLP/HTTP JSON documents
and keeps a queryable ledger of everything it rejects.

Layout:

* ``sources``   declared schemas and readers for the input tables
* ``functions`` column expressions (BER, OIDs, numbers, URLs, time)
* ``operators`` DataFrame-to-DataFrame operators and reports
* ``plans``     whole batch jobs that read table locations and write outputs
* ``streaming`` Structured Streaming versions of the jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
