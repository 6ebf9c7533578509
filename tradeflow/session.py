"""SparkSession helpers. The library works with any session; only the CLI creates one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults that spark-submit can override. INT64 timestamps have statistics that enable data skipping.
_JOB_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_job_session(app_name: str) -> SparkSession:
    """Create a session for a job. Master, resources and connectors come from spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, value in _JOB_DEFAULTS.items():
        spark.conf.set(key, submit_conf.get(key, value))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Streams started inside the block keep the overrides."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
