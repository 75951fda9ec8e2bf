"""One message stream split into several record types, each with the caller's key, format and schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from landkeep.plans.routing import RoutedType, write_by_caller_keys
from landkeep.sinks.batches import start_batch_sink
from landkeep.streaming.jobs import DRAIN, Trigger


@dataclass(frozen=True)
class StreamRoute:
    """Records of one type made from a stream.

    ``records`` turns rows of the stream into records, ``key`` gives each its
    destination, ``fields`` are the columns written and ``schema_json`` the
    Avro schema in the files of this type.
    """

    name: str
    records: Callable[[DataFrame], DataFrame]
    key: Column
    fields: Sequence[str | Column]
    schema_json: str


def route_stream(
    rows: DataFrame, routes: Sequence[StreamRoute], output: str, checkpoint: str, trigger: Trigger = DRAIN
) -> StreamingQuery:
    """Write every record type of a stream to destinations named by its own key.

    All types of a micro-batch appear together, and a replayed micro-batch
    adds no record to any.  The source is read once for all types.
    ``caller_key_manifest`` with ``batches`` lists the output.
    """

    def write(batch: DataFrame, folder: str) -> None:
        batch.persist()
        try:
            types = [RoutedType(r.name, r.records(batch), r.key, r.fields, r.schema_json) for r in routes]
            write_by_caller_keys(types, folder)
        finally:
            batch.unpersist()

    return start_batch_sink(rows, output, checkpoint, write, "route_stream", trigger)
