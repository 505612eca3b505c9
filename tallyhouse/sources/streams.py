"""Run a streaming query over all available data, then stop."""

import json
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import Progress


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, Progress], object],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call `handler` on each unprocessed micro-batch, resuming from `checkpoint_dir`.

    Spark replays a batch if the job stopped while processing it. The replay has the same progress
    marker, which tables use for exactly-once writes. The marker includes the query ID from the
    checkpoint, so batches from a new checkpoint are never mistaken for already committed ones.
    `settings` are Spark SQL settings that apply only to this stream.
    """
    checkpoint_folder = Folder(stream.sparkSession, checkpoint_dir)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint_folder.read_text("metadata"))["id"]
        handler(batch_df, {f"stream {stream_id}": batch_id})

    if settings:
        stream = _in_isolated_session(stream, settings)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(handle_batch)
    )
    writer.start().awaitTermination()


def _in_isolated_session(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind the stream to a new session via a global temp view, to keep `settings` isolated."""
    session = stream.sparkSession.newSession()
    view_name = f"tallyhouse_stream_{uuid4().hex}"
    for key, value in settings.items():
        session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
