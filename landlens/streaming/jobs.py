"""Long-running stream jobs: message source in, sink out, progress checkpointed.

Each starter wires a message source (format + options, e.g. "kafka" with
"kafka.bootstrap.servers", "subscribe", "startingOffsets" and
"failOnDataLoss") to one stream plan and an append sink (format + options,
e.g. a search-engine connector, or a file format with a path), and returns
the running query. Pass available_now=True to process what is there and
stop, which is how tests and catch-up runs use them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landlens.sources.tables import read_batch_view
from landlens.streaming import streams as S

# What the listing topic subscription normally needs besides the broker.
DEFAULT_SOURCE_OPTIONS = {"startingOffsets": "latest", "failOnDataLoss": "false"}


@dataclass
class Endpoint:
    """A stream source or sink: a format, its options and an optional path."""

    fmt: str
    options: dict = field(default_factory=dict)
    path: str | None = None


def _messages(spark: SparkSession, source: Endpoint) -> DataFrame:
    opts = dict(DEFAULT_SOURCE_OPTIONS) if source.fmt == "kafka" else {}
    opts.update(source.options)
    return S.read_message_stream(spark, source.fmt, opts, source.path)


def _start(df: DataFrame, sink: Endpoint, checkpoint: str, available_now: bool) -> StreamingQuery:
    return S.start_sink(df, sink.fmt, checkpoint, path=sink.path, options=sink.options, available_now=available_now)


def start_listing_counts(spark, source: Endpoint, sink: Endpoint, checkpoint: str, available_now=False):
    """Listings per city in 5-minute windows (10-minute watermark), appended when closed."""
    return _start(S.stream_listing_counts(_messages(spark, source)), sink, checkpoint, available_now)


def start_district_median(spark, source: Endpoint, sink: Endpoint, checkpoint: str, available_now=False):
    """Median price per m2 and count per district in 5-minute windows (5-minute watermark)."""
    return _start(S.stream_district_median(_messages(spark, source)), sink, checkpoint, available_now)


def start_price_alerts(
    spark, source: Endpoint, view_path: str, sink: Endpoint, checkpoint: str,
    threshold: float = S.ALERT_THRESHOLD, available_now=False,
):
    """Price alerts against the district view as read when the query starts."""
    view = read_batch_view(spark, view_path)
    return _start(S.stream_price_alerts(_messages(spark, source), view, threshold), sink, checkpoint, available_now)


def start_landing(spark, source: Endpoint, base: str, checkpoint: str, available_now=False):
    """Land the listing stream as dated JSON Lines files (read from the earliest offset)."""
    if source.fmt == "kafka":
        source = Endpoint(source.fmt, {"startingOffsets": "earliest", **source.options}, source.path)
    return S.start_landing(_messages(spark, source), base, checkpoint, available_now=available_now)


def start_quarantine(spark, source: Endpoint, sink: Endpoint, checkpoint: str, available_now=False):
    """Divert unusable messages, with their reason, to a quarantine sink."""
    return _start(S.quarantine_stream(_messages(spark, source)), sink, checkpoint, available_now)
