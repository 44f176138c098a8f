"""Publisher delivery metrics: daily file counts and sessionized row arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    expr,
    lag,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cropledger.archive import Archive
from cropledger.execution import broadcast_if_small
from cropledger.keys import FILE, SHEET
from cropledger.operators.releases import row_block, row_mask
from cropledger.storage.scratch import materialize
from cropledger.storage.store import TableStore, Transaction
from cropledger.streaming.runner import apply_batches, table_stream

DAILY_ARRIVALS = "daily_arrivals"
DELIVERIES = "deliveries"
SESSIONS = "delivery_sessions"

LATE_AFTER_SECONDS = 86_400
SESSION_GAP_MINUTES = 30

_DAY_KEY = ("publisher_id", "event_day")
_SESSION_KEY = ("publisher_id", "session_start")
_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"


def file_sizes(files: DataFrame) -> DataFrame:
    """Select file metadata, replacing the content with ``size_bytes``."""
    return files.selectExpr(
        *FILE, "published_at", "landed_at", "length(file_bytes) AS size_bytes"
    )


def maintain_daily_arrivals(
    sizes: DataFrame, store: TableStore, poll_every: str | None = None
) -> StreamingQuery:
    """Aggregate a ``file_sizes`` stream into ``daily_arrivals`` by publisher and publication date.

    Event time falls back to ``landed_at`` when ``published_at`` is null.
    """
    event_time = "coalesce(published_at, landed_at)"
    counts = (
        sizes.dropDuplicates(list(FILE))
        .selectExpr(
            "publisher_id",
            "size_bytes",
            f"CAST({event_time} AS date) AS event_day",
            f"CAST(CAST(landed_at - {event_time} AS decimal(19, 6)) AS double) AS delay_seconds",
        )
        .groupBy(*_DAY_KEY)
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("delay_seconds") > LATE_AFTER_SECONDS).alias("late_files"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )

    def upsert_daily_counts(batch: DataFrame, change: Transaction) -> None:
        change.upsert(DAILY_ARRIVALS, batch, _DAY_KEY)

    return apply_batches(
        DAILY_ARRIVALS,
        counts,
        store,
        upsert_daily_counts,
        poll_every,
        output_mode="update",
    )


def stream_daily_arrivals(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total and late-arriving files per publisher and publication date."""
    store = TableStore(spark, output_dir)
    sizes = table_stream(
        Archive(spark, tables_dir), "workbook_files", store, file_sizes
    )
    maintain_daily_arrivals(sizes, store)
    return store.read(DAILY_ARRIVALS)


def _without_cells(rows: DataFrame) -> DataFrame:
    return rows.drop("cells")


def _aggregate_deliveries(rows: DataFrame) -> DataFrame:
    """Aggregate rows into bitmasks of the row numbers received per sheet and time slot.

    The slot length equals the session gap, so a publisher's rows in one slot belong to the same session.
    """
    epoch_minute = "unix_date(CAST(landed_at AS date)) * 1440L + hour(landed_at) * 60 + minute(landed_at)"
    slot = expr(f"floor(({epoch_minute}) / {SESSION_GAP_MINUTES}) AS slot")
    return rows.groupBy(*SHEET, slot, row_block()).agg(
        F.min("landed_at").alias("first_at"),
        F.max("landed_at").alias("last_at"),
        row_mask(),
    )


def _aggregate_time_range(deliveries: DataFrame, *keys: str) -> DataFrame:
    return deliveries.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _sessionize(deliveries: DataFrame) -> DataFrame:
    """Group each publisher's deliveries into sessions.

    The window runs over time slots, so it sees at most 48 rows per publisher per day regardless of volume.
    """
    slot_window = Window.partitionBy("publisher_id").orderBy("slot")
    is_same_session = col("first_at") <= lag("last_at").over(slot_window) + expr(
        _GAP_INTERVAL
    )
    slots = (
        _aggregate_time_range(deliveries, "publisher_id", "slot")
        .withColumn("opens_at", when(is_same_session, None).otherwise(col("first_at")))
        .select(
            "publisher_id",
            "slot",
            F.max("opens_at").over(slot_window).alias("session_start"),
        )
    )
    return (
        deliveries.join(slots, ["publisher_id", "slot"])
        .groupBy(*SHEET, "session_start", "row_block")
        .agg(
            F.max("last_at").alias("last_at"),
            expr("bit_count(bit_or(row_mask)) AS row_count"),
        )
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("row_count").alias("row_count"),
            countDistinct("release_id", "dataset", "file_name").alias("sheet_count"),
        )
    )


def _read_overlapping_rows(
    store: TableStore, name: str, start_col: str, end_col: str, ranges: DataFrame
) -> DataFrame:
    """Read stored rows whose ``[start_col, end_col]`` range overlaps their publisher's ``[since, until]``.

    Filters on the publishers and overall time bounds are pushed down to the scan, and the tables are
    written sorted by publisher and time.
    """
    ranges = materialize(ranges)
    bounds = ranges.selectExpr("string(min(since))", "string(max(until))").first()
    since, until = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    pruned_df = store.read_related(name, ranges, ["publisher_id"]).filter(
        (col(end_col) >= since) & (col(start_col) <= until)
    )
    return (
        pruned_df.join(broadcast_if_small(ranges), "publisher_id")
        .filter(f"{end_col} >= since AND {start_col} <= until")
        .select(pruned_df.columns)
    )


def _update_sessions(batch: DataFrame, change: Transaction) -> None:
    """Recompute only the sessions within one session gap of the batch's time range."""
    incoming = change.append(
        DELIVERIES,
        _aggregate_deliveries(batch).orderBy("publisher_id", "slot", "release_id"),
    )
    if SESSIONS not in change.store.tables:
        change.replace(SESSIONS, _sessionize(incoming).orderBy(*_SESSION_KEY))
        return
    search_ranges = incoming.groupBy("publisher_id").agg(
        expr(f"min(first_at) - {_GAP_INTERVAL} AS since"),
        expr(f"max(last_at) + {_GAP_INTERVAL} AS until"),
    )
    affected_sessions = materialize(
        _read_overlapping_rows(
            change.store, SESSIONS, "session_start", "session_end", search_ranges
        )
    )
    affected_ranges = affected_sessions.groupBy("publisher_id").agg(
        F.min("session_start").alias("since"), F.max("session_end").alias("until")
    )
    existing = _read_overlapping_rows(
        change.store, DELIVERIES, "first_at", "last_at", affected_ranges
    )
    change.replace_groups(
        SESSIONS,
        _sessionize(incoming.union(existing)).orderBy(*_SESSION_KEY),
        affected_sessions.select(*_SESSION_KEY),
    )


def maintain_delivery_sessions(
    rows: DataFrame, store: TableStore, poll_every: str | None = None
) -> StreamingQuery:
    """Maintain each publisher's sessions in ``delivery_sessions``. A late row may merge two sessions."""
    return apply_batches(
        SESSIONS, _without_cells(rows), store, _update_sessions, poll_every
    )


def stream_delivery_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each publisher's incoming rows, so that a rebuild can run once per session."""
    archive = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    rows = table_stream(archive, "report_rows", store, _without_cells)
    maintain_delivery_sessions(rows, store)
    return store.read(SESSIONS)
