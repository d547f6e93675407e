"""Output records sent to a broker's topics, each once.

A broker cannot take part in Spark's commits: a batch that stops while it sends has sent
some of its records. Every record therefore carries a name, and a ledger notes for each
batch when sending began and that it was done. A batch found begun but not done asks the
topics for the names that have arrived since, and sends only the others.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.sources.sinks import path_exists, read_note, write_note


class FileTopics:
    """Topics kept as a Parquet table of records; a send is committed as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def send(self, records: DataFrame) -> None:
        records.select("topic", "line", "record", F.current_timestamp().alias("sent_ts")) \
            .write.mode("append").parquet(self.path)

    def records(self) -> DataFrame:
        schema = "topic string, line string, record string, sent_ts timestamp"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def sent_since(self, millis: int) -> DataFrame:
        return self.records().where(F.unix_millis("sent_ts") >= millis).select("record")


class KafkaTopics:
    """Topics of a Kafka broker. A record's name travels in its header, the line is its value.

    ``names`` gives the broker's topic for ``status`` and ``average``; ``options`` are those of
    Spark's Kafka connector, which must be on the class path.
    """

    def __init__(self, spark: SparkSession, options: dict, names: dict[str, str]):
        self.spark, self.options, self.names = spark, options, names

    def send(self, records: DataFrame) -> None:
        topic = F.create_map(*(F.lit(x) for pair in self.names.items() for x in pair))[F.col("topic")]
        header = F.array(F.struct(F.lit("record").alias("key"), F.encode("record", "UTF-8").alias("value")))
        records.select(topic.alias("topic"), F.col("line").alias("value"), header.alias("headers")) \
            .write.format("kafka").options(**self.options).save()

    def sent_since(self, millis: int) -> DataFrame:
        found = self.spark.read.format("kafka").options(**self.options).options(
            subscribe=",".join(self.names.values()), includeHeaders="true", startingTimestamp=str(millis),
            startingOffsetsByTimestampStrategy="latest").load()
        return found.select(F.explode("headers").alias("header")).where("header.key = 'record'").select(
            F.decode("header.value", "UTF-8").alias("record"))


class TopicPublisher:
    """Sends the records of numbered batches to ``topics``, with its ledger under ``path``.

    ``leeway`` seconds cover the difference between the broker's clock and this one's.
    """

    def __init__(self, spark: SparkSession, path: str, topics: FileTopics | KafkaTopics, leeway: int = 60):
        self.spark, self.path, self.topics, self.leeway = spark, path.rstrip("/"), topics, leeway

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Send the ``topic, line, record`` rows of a batch that have not been sent yet."""
        if read_note(self.spark, f"{self.path}/done", batch_id):
            return
        begun = read_note(self.spark, f"{self.path}/begun", batch_id)
        if begun:
            records = records.join(self.topics.sent_since(begun["millis"] - 1000 * self.leeway), "record", "left_anti")
        else:
            write_note(self.spark, f"{self.path}/begun", batch_id, {"millis": int(time.time() * 1000)})
        self.topics.send(records)
        write_note(self.spark, f"{self.path}/done", batch_id, {"batch_id": batch_id})
