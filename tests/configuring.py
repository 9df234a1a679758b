"""Temporary Spark configuration overrides for individual tests."""

from contextlib import contextmanager

from qrelmill.operators.joins import ROWS_PER_TASK_SETTING

# Force small inputs through the large-data code paths: multiple range partitions, salted joins and no
# broadcasts. The time zone is UTC+5:45, so neither its day nor its hour boundaries align with UTC.
LARGE_DATA_CONF = {
    ROWS_PER_TASK_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
