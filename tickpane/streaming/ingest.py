"""Streaming job that validates ticker responses and publishes them as tick messages."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpane.operators.messages import encode_ticks
from tickpane.operators.quotes import (
    get_accepted_ticks,
    validate_responses,
    get_rejected_responses,
)
from tickpane.sources.scratch import cached
from tickpane.sources.segments import BatchId, SegmentFolder
from tickpane.sources.topics import Topic
from tickpane.streaming.runtime import Run
from tickpane.windows import TICK_INTERVAL

_log = logging.getLogger(__name__)


def start_ingest(
    responses: DataFrame,
    prices: Topic,
    quarantine_path: str,
    run: Run,
    tick_interval: timedelta = TICK_INTERVAL,
) -> StreamingQuery:
    """Publish one tick message per valid response in the ``responses`` stream.

    Invalid responses are appended to ``quarantine_path`` with their rejection reason and do not fail the job.
    """
    quarantine = SegmentFolder(responses.sparkSession, quarantine_path)

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            prices.publish(
                encode_ticks(get_accepted_ticks(batch_df, tick_interval)), batch_id
            )
            if quarantine.append(
                get_rejected_responses(batch_df), "reject_offset", batch_id
            ):
                _log.info(
                    "batch %d: responses without a usable price went to %s",
                    batch_id.number,
                    quarantine_path,
                )

    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))
    return run.for_each_batch(
        validate_responses(responses).withColumn("payload", rejected_payload),
        route_batch,
    )
