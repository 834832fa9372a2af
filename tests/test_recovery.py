"""Messages that never reached the landing area are found and landed; all messages are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F
from landlens.streaming.recovery import landing_gaps
from tests.test_streaming import T0, run


def test_gaps_run_on_over_blocks(spark):
    chance = random.Random(5)
    rows = [(p, o, T0, chance.random() < 0.8) for p in range(3) for o in range(p, 200, 1 + p)]
    expected = []
    for p in range(3):
        gap = 0
        for _, o, _, lost in [r for r in rows if r[0] == p] + [(p, 999, T0, False)]:
            if lost:
                gap, start, last = gap + 1, (o if not gap else start), o
            elif gap:
                expected.append((p, start, last, gap))
                gap = 0
    state = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, lost boolean").withColumn("value", F.lit(""))
    for block in (1, 3, 50, 1_000):
        found = landing_gaps(state, block).collect()
        assert sorted((g.partition, g.first_offset, g.last_offset, g.lost_messages) for g in found) == expected
