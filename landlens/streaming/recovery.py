"""Recovery of messages that never reached the landing area, for instance after a failed write.

Landed files are left as they are. Recovered messages go into a folder of their
own inside the area, which counts from the moment its ledger names it, so a
recovery that stops midway lands nothing and is simply run again. No landing
stream may write to the area meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.functions.listing import utc_date
from landlens.ledger import Ledger
from landlens.plans.batch import keep_table
from landlens.streaming.streams import landed_by_day, landing_records, recovered, usable_stream

#: Offsets that one task looks at together; a partition of the stream may hold any number of them.
BLOCK = 1_000_000

_MESSAGE = ["partition", "offset", "landing_date", "digest"]


def landing_state(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Messages that belong in the landing area, each with whether it is lost; only lost ones keep their value.

    A message that occurs several times has to be landed as often. Both sides
    are put together and counted, so that they meet in a single shuffle.
    """
    due = usable_stream(messages).select("partition", "offset", "timestamp", "value", utc_date("timestamp").alias("landing_date"))
    due = due.withColumns({"digest": F.xxhash64("value"), "is_landed": F.lit(False)})
    there = landed.select("partition", "offset", "landing_date", F.xxhash64("value").alias("digest"), F.lit(True).alias("is_landed"))
    both = due.unionByName(there, allowMissingColumns=True)
    same = Window.partitionBy(*_MESSAGE)
    copies = both.withColumns(
        {"landed": F.count_if("is_landed").over(same), "copy": F.row_number().over(same.orderBy("is_landed", "timestamp"))}
    )
    lost = F.col("copy") > F.col("landed")
    return copies.filter("not is_landed").select("partition", "offset", "timestamp", F.when(lost, F.col("value")).alias("value"), lost.alias("lost"))


def landing_gaps(state: DataFrame, block: int = BLOCK) -> DataFrame:
    """Runs of lost messages of one partition with no landed message between them, in offset order.

    A lost message belongs to the gap after the last landed offset before it. That
    offset is looked for in blocks of offsets; what earlier blocks end with is
    passed on as one row a block, so no task sees a whole partition.
    """
    rows = state.select("partition", "offset", "timestamp", "lost", F.floor(F.col("offset") / block).alias("block"))
    landed = F.when(~F.col("lost"), F.col("offset"))
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("partition", "block").agg(F.max(landed).alias("last"))
    blocks = blocks.select("partition", "block", F.max("last").over(earlier).alias("before_block"))
    within = Window.partitionBy("partition", "block").orderBy("offset")
    after = F.coalesce(F.max(landed).over(within), F.col("before_block"))
    gaps = rows.join(blocks, ["partition", "block"], "left").withColumn("after", after).filter("lost").groupBy("partition", "after")
    return gaps.agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("lost_messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).drop("after")


def repair_landing_gaps(spark: SparkSession, messages: DataFrame, base: str) -> DataFrame:
    """Land every message that the landing area below `base` lacks; returns one row per gap that there was."""
    state = keep_table(landing_state(messages, landed_by_day(spark, base)))
    lost = state.filter("lost")
    if not lost.isEmpty():
        ledger = Ledger(spark, recovered(base))
        folder = ledger.new_folder()
        landing_records(lost).write.partitionBy("landing_date").text(folder)
        ledger.finish(folder, spark.createDataFrame([(folder.rsplit("/", 1)[-1],)], "name string"))
    return landing_gaps(state)
