"""Parsing and deduplication of receipt feed messages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds

from tillroll.functions import category_field, seconds_since_epoch
from tillroll.operators.filters import Selection, drop_incomplete
from tillroll.operators.records import parse_records


def parse_complete_records(
    messages: DataFrame, selection: Selection | None = None
) -> DataFrame:
    """Parse complete lines into records, optionally filtering to the selected categories."""
    if selection:
        messages = messages.filter(
            category_field("raw_line").isin(selection.values("category"))
        )
    return drop_incomplete(parse_records(messages))


def deduplicate_messages(
    messages: DataFrame, key: str, state_ttl: str | None = None
) -> DataFrame:
    """Keep the first delivery of each message, storing one key per message in state.

    By default there is no watermark, because a message may be delivered or redelivered after any
    delay and must count exactly once. With `state_ttl`, such as "7 days", keys are evicted from
    state that long after their `sent_at`, and messages that arrive any later are dropped.
    """
    locally_deduped = _drop_local_duplicates(messages, key)
    if state_ttl is None:
        return locally_deduped.dropDuplicates([key])
    # Watermarks require a timezone-aware timestamp.
    events = locally_deduped.withColumn(
        "_sent", timestamp_seconds(seconds_since_epoch("sent_at"))
    )
    return (
        events.withWatermark("_sent", state_ttl)
        .dropDuplicates([key, "_sent"])
        .drop("_sent")
    )


def _drop_local_duplicates(messages: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    A stuck producer can flood the feed with one message. Spark does no map-side deduplication on
    streams, so all of those duplicates would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema)
