"""The pipeline's scalar functions as Spark SQL temporary functions.

After ``register(spark)``, SQL users can write ``ip_to_int(ip_address)``,
``ip_join_key(ip_int)``, ``event_time(text)`` and ``time_of_day(hour)`` in
queries and join conditions. They are SQL-bodied functions, so they are
inlined into the plan and compiled with it; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from loglark.functions.localtime import TIME_OF_DAY

_IP_TO_INT = r"""
CREATE OR REPLACE TEMPORARY FUNCTION ip_to_int(ip STRING) RETURNS BIGINT RETURN
  CASE WHEN ip RLIKE '^0*[0-9]{1,3}\\.0*[0-9]{1,3}\\.0*[0-9]{1,3}\\.0*[0-9]{1,3}\\z'
        AND CAST(split(ip, '\\.')[0] AS BIGINT) <= 255 AND CAST(split(ip, '\\.')[1] AS BIGINT) <= 255
        AND CAST(split(ip, '\\.')[2] AS BIGINT) <= 255 AND CAST(split(ip, '\\.')[3] AS BIGINT) <= 255
       THEN CAST(split(ip, '\\.')[0] AS BIGINT) * 16777216 + CAST(split(ip, '\\.')[1] AS BIGINT) * 65536
          + CAST(split(ip, '\\.')[2] AS BIGINT) * 256 + CAST(split(ip, '\\.')[3] AS BIGINT)
  END
"""

_IP_JOIN_KEY = """
CREATE OR REPLACE TEMPORARY FUNCTION ip_join_key(ip_int BIGINT) RETURNS BIGINT RETURN shiftright(ip_int, 16)
"""

_EVENT_TIME = r"""
CREATE OR REPLACE TEMPORARY FUNCTION event_time(t STRING) RETURNS TIMESTAMP_NTZ RETURN
  CASE WHEN t RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?\\z'
       THEN try_cast(concat(substring(t, 1, 10), ' ', substring(t, 12, 15)) AS TIMESTAMP_NTZ) END
"""


def _time_of_day() -> str:
    labels = ", ".join(f"'{label}'" for _, label in TIME_OF_DAY)
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION time_of_day(h INT) RETURNS STRING RETURN
  CASE WHEN h BETWEEN 0 AND 23 THEN element_at(array({labels}), h + 1) END
"""


def register(spark: SparkSession) -> None:
    """Create the temporary SQL functions in this session."""
    for statement in (_IP_TO_INT, _IP_JOIN_KEY, _EVENT_TIME, _time_of_day()):
        spark.sql(statement)
