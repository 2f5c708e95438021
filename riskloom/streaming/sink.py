"""Exactly-once streaming sink for the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.jobs.lineage import exclude_withdrawn_sites
from riskloom.sources.store import Commit, Store


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Commit, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``, excluding rows from withdrawn sites.

    ``every`` sets the trigger interval; without it, the query processes all available data and stops. The batch ID
    is committed atomically with the data, so replaying a batch after a restart is idempotent.
    """
    batch_id_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.marked(batch_id_key)
        if last_batch_id is not None and last_batch_id > batch_id:
            raise RuntimeError(
                f"The store has seen batch {last_batch_id} of {name}, but its checkpoint is older or gone."
            )
        if last_batch_id == batch_id:
            # A replayed batch must still be evaluated so that Spark updates its aggregation state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            write_batch(
                commit,
                (
                    exclude_withdrawn_sites(batch_df, commit)
                    if "site_code" in batch_df.columns
                    else batch_df
                ),
            )
            commit.mark(batch_id_key, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
