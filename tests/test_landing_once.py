"""Landing messages once, and what relies on it: order of self-training, start positions and window reads."""

import json
import random

import pytest

from epiflow.schema import ENVELOPE_SCHEMA
from epiflow.streaming.windows import behind_marks


def envelopes(spark, places):
    """Made-up messages at (partition, offset)."""
    rows = [(None, None, "t", p, o, None, 0) for p, o in places]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_a_quiet_partition_is_not_read_again(spark):
    messages = spark.createDataFrame([("t", p, o) for p in range(3) for o in range(100)], "topic string, partition int, offset long")
    # Partition 1 has no mark yet but brought nothing new either.
    resumed = spark.createDataFrame([("t", 0, 94), ("t", 2, 89)], "topic string, partition int, last_offset long").collect()
    read = behind_marks(messages, resumed).groupBy("partition").count().collect()
    assert {r.partition: r["count"] for r in read} == {0: 5, 2: 10}
