"""Word counts, running counts and running sums over text and event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.json import integer_field
from rowtide.functions.split import explode_tokens, split_on_space, text_lines
from rowtide.operators import nested
from rowtide.operators.running import running_total
from rowtide.plans import feeds


def tokens(lines: DataFrame, splitter=split_on_space, value: str = "value") -> DataFrame:
    """One row per token of each line (``word``, 1-based ``token_no``)."""
    return explode_tokens(lines, splitter(F.col(value)))


def word_count(lines: DataFrame, splitter=split_on_space, value: str = "value") -> DataFrame:
    """Final count per distinct token over all lines (combined map-side)."""
    return (tokens(lines.select(value), splitter, value)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def running_word_count(lines: DataFrame, splitter=split_on_space) -> DataFrame:
    """For every token occurrence, the number of occurrences of its word so far.

    Input order is lines by ``line_id``, then tokens left to right. Frequent
    words are split into order ranges (see :mod:`rowtide.operators.running`)
    so that no word is counted in a single task.
    """
    toks = tokens(lines.select("line_id", "value"), splitter).select("line_id", "token_no", "word")
    counted = running_total(toks, "word", F.lit(1).cast("bigint"), ["line_id", "token_no"],
                            name="n", peers=False)
    return counted.select("line_id", "token_no", "word", "n")


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over ``text_lines``, split at single spaces."""
    return running_word_count(feeds.read_table(spark, data_dir, "text_lines"))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all lines of all documents, split at single spaces."""
    docs = feeds.read_table(spark, data_dir, "documents").select("text")
    lines = docs.select(F.explode(text_lines(F.col("text"))).alias("value"))
    return word_count(lines)


def sensor_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading, the sensor's total of ``vc`` over readings up to its time.

    Readings with equal sensor and time count together; a late reading takes
    its place by time, not arrival.
    """
    readings = feeds.read_table(spark, data_dir, "sensor_readings").select("sensor_id", "ts", "vc")
    out = running_total(readings, "sensor_id", F.col("vc").cast("bigint"), "ts", name="total", peers=True)
    return out.select("sensor_id", "ts", "vc", "total")


def event_value_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event, the running sum of ``value`` per user by time then id."""
    events = feeds.read_table(spark, data_dir, "events").select("event_id", "user_id", "ts", "value")
    out = running_total(events, "user_id", "value", ["ts", "event_id"], name="running_value", peers=True)
    return out.select("event_id", "user_id", "ts", "running_value")


def event_prop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer property ``k`` of each event's JSON properties (null when absent or not an integer)."""
    events = feeds.read_table(spark, data_dir, "events")
    return events.select("event_id", integer_field(F.col("props"), "k").alias("k"))


def embedding_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each embedding (0-based place); empty vectors keep one row."""
    emb = feeds.read_table(spark, data_dir, "embeddings")
    return nested.expand_array(emb, "embedding", "pos", "value", keep=["vec_id"])
