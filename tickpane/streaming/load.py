"""Streaming job that loads score messages into a store as keyed documents."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpane import schemas
from tickpane.operators.messages import decode_scores, to_score_documents
from tickpane.sources.files import FileSystem
from tickpane.sources.parquet import BATCH_BYTES
from tickpane.sources.score_stores import DOCUMENT_KEY, ParquetScoreStore, ScoreStore
from tickpane.sources.scratch import cached
from tickpane.sources.segments import BatchId
from tickpane.sources.topics import Start, Topic
from tickpane.streaming.runtime import Mode, Run
from tickpane.windows import WINDOW_LABELS

LIVE_BATCH_MESSAGES = 1000


class LoadProgress:
    """A progress log with one small JSON file for each batch loaded into a Parquet store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        self._files.ensure_folder()

    def read(self) -> DataFrame:
        """Return the progress records. ``n_waiting`` counts messages that were fetched but not yet loaded."""
        return self._spark.read.schema(schemas.LOAD_PROGRESS_SCHEMA).json(self._path)

    def upsert(
        self,
        store: ParquetScoreStore,
        messages: DataFrame,
        documents: DataFrame,
        n_pending: int,
    ) -> int:
        """Upsert the ``documents`` built from ``messages`` and log the batch, unless it is already logged.

        Return the number of messages still pending.
        """
        first_offset, last_offset, n_messages = messages.agg(
            F.min("msg_offset"), F.max("msg_offset"), F.count("*")
        ).first()
        if n_messages and not self._files.last_match(
            f"batch-*_{first_offset}_{last_offset}.json"
        ):
            existing_keys = store.keys_before(first_offset)
            with cached(documents):
                n_keys = documents.count()
                n_replaced = (
                    existing_keys.join(documents, list(DOCUMENT_KEY), "semi")
                    .distinct()
                    .count()
                )
                previous = self._last_record() or {
                    "batch_number": 0,
                    "n_documents": existing_keys.distinct().count(),
                }
                store.upsert(documents)
            record = {
                "batch_number": previous["batch_number"] + 1,
                "first_offset": first_offset,
                "last_offset": last_offset,
                "n_messages": n_messages,
                "n_waiting": n_pending - n_messages,
                "n_inserted": n_keys - n_replaced,
                "n_replaced": n_replaced,
                "n_documents": previous["n_documents"] + n_keys - n_replaced,
            }
            self._files.publish_text(
                f"batch-{record['batch_number']:010d}_{first_offset}_{last_offset}.json",
                json.dumps(record),
            )
        return n_pending - n_messages

    def _last_record(self) -> dict | None:
        filename = self._files.last_match("batch-*.json")
        return json.loads(self._files.read_text(filename)) if filename else None


def start_load(
    scores: Topic,
    store: ScoreStore,
    run: Run,
    labels: Sequence[str] = WINDOW_LABELS,
    max_messages: int | None = None,
    start: Start | None = None,
    progress: LoadProgress | None = None,
    max_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Upsert each score message entry into the collection for its label, skipping lost offsets.

    Each upsert handles at most ``max_messages`` messages and defers the rest to the next. By default, the
    limit is 1,000 for a live run, while a backlog is loaded ``max_bytes`` at a time. Upserts are idempotent, so
    replaying a batch after a failure is safe. ``start`` applies only to a new checkpoint.
    """
    if progress and not isinstance(store, ParquetScoreStore):
        raise ValueError("progress can be recorded only for a store in a folder")
    if max_messages is None and run.mode is Mode.LIVE:
        max_messages = LIVE_BATCH_MESSAGES

    def load_batch(messages: DataFrame, batch_id: BatchId) -> None:
        n_pending = messages.count() if progress else None
        for chunk in scores.portions(messages, max_messages):
            documents = to_score_documents(chunk, labels)
            if progress:
                n_pending = progress.upsert(store, chunk, documents, n_pending)
            else:
                store.upsert(documents)

    stream = run.subscribe(scores, "scores", start).stream(
        max_messages, skip_missing=True, max_bytes=max_bytes
    )
    return run.for_each_batch(decode_scores(stream), load_batch)
