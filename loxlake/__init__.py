"""loxlake: a Spark-native analytics engine for bulk liquid-oxygen supply chains.

Plants make liquid oxygen, trucks carry it to hospital tanks, and sensors report
both ends. The package turns locale-formatted raw exports into typed Silver
tables and a Gold star schema, estimates tank levels and dry-out risk, reports
plant output, margins and maintenance, forecasts demand against capacity,
audits data quality, and rolls sensor topics into event-time windows.

Every operator is a pure ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst sees one plan from scan to result.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
