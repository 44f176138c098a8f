"""Reading a table as a stream, and applying each batch to a store exactly once."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cropledger.archive import Archive
from cropledger.execution import input_bytes, input_file_count
from cropledger.keys import FILE
from cropledger.sources.tables import table_path
from cropledger.storage import files
from cropledger.storage.store import TableStore, Transaction

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 1000
_SLICE_BYTES = 16 << 20
# By default the file source ignores files that are a week older than the newest it has seen.
_NO_AGE_LIMIT = "36500d"


def _whole(rows: DataFrame) -> DataFrame:
    return rows


def _exclude_matching_rows(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The rows whose content no row of the same file in ``others`` has."""
    content = struct(*FILE, xxhash64(*rows.columns).alias("hash"))
    return rows.join(
        others.select(content.alias("seen")), content == col("seen"), "left_anti"
    )


def table_stream(
    archive: Archive,
    name: str,
    store: TableStore,
    narrow: Callable[[DataFrame], DataFrame] = _whole,
) -> DataFrame:
    """Stream one of the archive's tables, reduced by the filter or projection ``narrow``.

    A backlog is worked off in several batches, so that a stop loses little. A table that is a folder is
    read in place as files are added. Any other, a single file or a table that ``ingest`` has committed,
    changes as a whole. At each start, its rows that the stream hasn't had are told by their content and
    cut by ``landed_at`` into slices, kept beside the store's checkpoint.
    """
    spark = archive.spark
    table = archive.table(name)
    path = table_path(archive.folder, name)

    def read(like: DataFrame, folder: str, file_count: int) -> DataFrame:
        per_batch = min(max(file_count // BACKLOG_BATCHES, 1), MAX_FILES_PER_BATCH)
        reader = spark.readStream.schema(like.schema).option(
            "maxFilesPerTrigger", per_batch
        )
        return reader.option("maxFileAge", _NO_AGE_LIMIT).parquet(folder)

    if files.is_folder(spark, path):
        return narrow(read(table, path, input_file_count(table)))

    rows = narrow(table)
    inbox = f"{store.path}/slices/{name}-{narrow.__name__.strip('_<>')}"
    slice_count = BACKLOG_BATCHES * math.ceil(
        input_bytes(table) / BACKLOG_BATCHES / _SLICE_BYTES
    )
    if has_run := files.exists(spark, inbox):
        rows = _exclude_matching_rows(
            rows, spark.read.schema(rows.schema).parquet(inbox)
        )
    if not (has_run and rows.isEmpty()):
        rows.repartitionByRange(slice_count, "landed_at").write.mode("append").parquet(
            inbox
        )
    return read(rows, inbox, slice_count)


def apply_batches(
    name: str,
    stream: DataFrame,
    store: TableStore,
    apply: Callable[[DataFrame, Transaction], object],
    poll_every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the store's query ``name``, which commits what ``apply`` makes of each batch.

    Unless ``poll_every`` names an interval such as ``1 minute``, this returns once the query has caught
    up, and its tables then exist even if there was no input.

    The batch id is committed with the tables, so a batch that Spark delivers again after a stop is
    skipped if, and only if, its changes are in the store.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batches.get(name, -1):
            with store.transaction({name: batch_id}) as change:
                apply(batch, change)
        else:
            # Stateful operators only record a batch that has been run.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(apply_once)
        .start()
    )
    if not poll_every:
        query.awaitTermination()
        if name not in store.last_batches:
            with store.transaction({name: -1}) as change:
                apply(store.spark.createDataFrame([], stream.schema), change)
    return query


def append_and_read_affected(
    change: Transaction, name: str, rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to a table. Returns the keys they touch, and all rows so far of those keys."""
    added = change.append(name, rows)
    return added.select(*key).distinct(), added.unionByName(
        change.store.read_related(name, added, key)
    )
