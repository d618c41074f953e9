"""Spark session settings shared across tests."""

from varve.operators.joins import BROADCAST_LIMIT_SETTING

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
