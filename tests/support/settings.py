"""Shared Spark configuration for tests."""

# Disable automatic broadcast joins and shuffle partition coalescing so small tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
