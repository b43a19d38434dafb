"""loglark: a PySpark pipeline for video-game event logs.

Raw JSON event documents are loaded from landed files (in batches or as a
stream), typed, geolocated with a bucketed IP-range join, converted to each
gamer's local time, weekday and time of day, and merged insert-only into an
enriched table. Curated session reports, change streams and data-quality
checks sit on top. Everything runs as DataFrame / Spark SQL / Structured
Streaming plans; no rows are gathered on the driver.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
