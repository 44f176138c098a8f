"""Streaming jobs that extract figures from incoming workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cropledger.archive import Archive
from cropledger.datasets import INDICATOR_PRICES
from cropledger.execution import broadcast_if_small, cached
from cropledger.keys import FACT_KEY, FILE, SHEET
from cropledger.operators.facts import facts, filter_new_or_updated
from cropledger.operators.sheets import filter_rows_with_layout, figures
from cropledger.operators.structure import classify_rows
from cropledger.sources import workbooks
from cropledger.storage.scratch import materialize
from cropledger.storage.store import TableStore, Transaction
from cropledger.streaming.runner import apply_batches, table_stream

FIGURES = "workbook_figures"
SEEN_WORKBOOKS = "seen_workbooks"
QUARANTINE = "quarantined_workbooks"
LATEST_FIGURES = "latest_landed_figures"

_PRECEDENCE = ("release_id", "file_name")


def _extract_workbook_figures(decoded: DataFrame, layouts: DataFrame) -> DataFrame:
    return figures(
        classify_rows(workbooks.sheet_rows(decoded), layouts, keep_superseded=True)
    )


def maintain_workbook_figures(
    files: DataFrame,
    layouts: DataFrame,
    store: TableStore,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Append each workbook's figures to ``workbook_figures`` once, and quarantine unreadable workbooks.

    ``seen_workbooks`` tracks every workbook key, so redelivered workbooks are skipped before decoding.
    """

    def append_figures(batch: DataFrame, transaction: Transaction) -> None:
        seen_keys = materialize(
            store.read_related(
                SEEN_WORKBOOKS,
                transaction.append(SEEN_WORKBOOKS, batch.select(*FILE).distinct()),
                FILE,
            )
        )
        new_files = batch.join(broadcast_if_small(seen_keys), list(FILE), "left_anti")
        with cached(workbooks.decode_workbooks(new_files)) as decoded:
            figures_df = _extract_workbook_figures(decoded, layouts).select(
                *FILE,
                "dataset",
                "row_no",
                "col_no",
                "section",
                "country",
                "period_year",
                "amount",
            )
            transaction.append(FIGURES, figures_df)
            transaction.append(QUARANTINE, workbooks.unreadable(decoded))

    return apply_batches(
        FIGURES, workbooks.workbooks_among(files), store, append_figures, poll_every
    )


def stream_workbook_figures(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode and parse incoming workbooks, appending their figures exactly once."""
    archive = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    files = table_stream(archive, "workbook_files", store)
    maintain_workbook_figures(files, archive.layouts, store)
    return store.read(FIGURES)


def maintain_latest_figures(
    files: DataFrame,
    layouts: DataFrame,
    store: TableStore,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest fact per key into ``latest_landed_figures``, ranked by release, then file name.

    Arrival time is ignored, so an older release that arrives late never overwrites newer figures.
    """

    def upsert_latest_figures(batch: DataFrame, transaction: Transaction) -> None:
        workbook_files = filter_rows_with_layout(
            workbooks.workbooks_among(batch), layouts
        ).filter(f"dataset != '{INDICATOR_PRICES}'")
        batch_facts = facts(
            _extract_workbook_figures(
                workbooks.decode_workbooks(workbook_files), layouts
            ),
            by=SHEET,
        )
        incoming = materialize(batch_facts.select(*FACT_KEY, "amount", *_PRECEDENCE))
        # A figure is only ever replaced by a newer one, so superseded rows don't affect the comparison.
        existing = store.read_related(
            LATEST_FIGURES, incoming, ["publisher_id"], keep_superseded=True
        )
        updates = filter_new_or_updated(
            incoming, existing, FACT_KEY, _PRECEDENCE, ordered=True
        )
        transaction.upsert(LATEST_FIGURES, updates.select(incoming.columns), FACT_KEY)

    return apply_batches(
        LATEST_FIGURES, files, store, upsert_latest_figures, poll_every
    )


def stream_latest_figures(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each publisher's latest figures up to date, regardless of workbook arrival order."""
    archive = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    files = table_stream(archive, "workbook_files", store)
    maintain_latest_figures(files, archive.layouts, store)
    return store.read(LATEST_FIGURES)
