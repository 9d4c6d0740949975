"""Publishing encoded change records to a message topic, or to a file folder standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "key", "value"]


def as_messages(payloads: DataFrame, topic: str, value_col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows ready for a topic: the topic name, a null key and the payload as value, unchanged."""
    return payloads.select(*keep, F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                           F.col(value_col).alias("value"))


def publish_changes(payloads: DataFrame, topic: str, path: str | None = None,
                    kafka_options: dict[str, str] | None = None, value_col: str = "payload",
                    keep: tuple[str, ...] = ()) -> None:
    """Send each payload as one message with no key to ``topic``.

    With ``kafka_options`` (``kafka.bootstrap.servers``, acks, retries, batch size, ...) the
    rows go to a broker through Spark's Kafka sink, which needs the Kafka connector on the
    classpath; otherwise they are appended as Parquet to ``path``. The settings never
    change the rows.
    """
    messages = as_messages(payloads, topic, value_col, keep)
    if kafka_options:
        messages.select("topic", "key", "value").write.format("kafka").options(**kafka_options).save()
    elif path:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give kafka_options or a folder path")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """What a folder sink holds: one row per published message."""
    return spark.read.parquet(path)
