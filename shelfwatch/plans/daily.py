"""Daily job that turns vendor workbooks into one labelled workbook and one message per store.

Each run writes to its own directory, ``<output_dir>/daily/<run date>_<config>/<attempt>``, or the
equivalent under ``trial``. The steps produce these outputs, in order::

    mail/      landed attachments, plus skipped attachments with a reason
    ingest/    the feed, plus rejected files with a reason
    routed/    the stores and each store's ordered report rows
    reports/   one workbook per store that has rows
    outbox/    one message per enabled store, as plain Parquet

Each step is committed atomically. A rerun completes only the missing work, regardless of other
runs in between, and the outbox is written last. Every store therefore gets exactly one message,
and only after its workbook is complete. A run never inherits an earlier run's reports and its
directory is never moved, so a queued message always references the correct workbook.
"""

import logging
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shelfwatch.feed.workbooks import FEED, REJECTED_FILES, ingest_workbooks
from shelfwatch.functions.dates import status_date_of
from shelfwatch.labels.classify import STATUS_COUNTS, Labeller, count_statuses
from shelfwatch.labels.report import build_report
from shelfwatch.mail.pickup import LANDING, SKIPPED, to_workbook_files, land_attachments
from shelfwatch.routing.configs import require_stores
from shelfwatch.routing.delivery import (
    OUTBOX,
    build_outbox,
    read_store_workbooks,
    report_layout,
    with_workbook_name,
)
from shelfwatch.routing.routes import enabled_routes, route_in_order
from shelfwatch.schemas import LINEAGE, REPORT, REPORT_COLUMNS, STORES, to_ddl
from shelfwatch.settings import Settings
from shelfwatch.sinks.workbooks import workbook_path, write_workbooks
from shelfwatch.sources.folders import list_files
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.folders import Folder
from shelfwatch.storage.published import publish, read_published

log = logging.getLogger(__name__)

RUN_OUTBOX = Table("outbox", f"{OUTBOX.schema}, attachment_path string")

_RUN_STORES = Table("stores", to_ddl(STORES))
_ROUTED_ROWS = Table("rows", f"store_name string, row_no long, {to_ddl(REPORT)}")


class Run:
    """The steps and outputs of a single job run. Use ``start_run`` to create an instance."""

    def __init__(
        self,
        tables: Tables,
        stores: DataFrame,
        run_date: date,
        run_dir: str,
        settings: Settings,
    ):
        self._tables = tables
        self._stores = stores
        self._run_date = run_date
        self._settings = settings
        self.mail = Dataset(tables.spark, f"{run_dir}/mail")
        self.ingest = Dataset(tables.spark, f"{run_dir}/ingest")
        self._routed = Dataset(tables.spark, f"{run_dir}/routed")
        self.reports = Folder(tables.spark, f"{run_dir}/reports")
        self.outbox_folder = Folder(tables.spark, f"{run_dir}/outbox")

    def prepare_from_mail(self) -> None:
        """Land, parse, label and route mail attachments. Fails if all workbooks lack a column."""
        # Refetch mail until ingestion succeeds, since a corrected workbook may have arrived.
        if not self.ingest.exists():
            land_attachments(
                self._tables.messages,
                self._tables.attachments,
                self._run_date,
                self.mail.path,
                self._settings.mail_subject,
            )
        self.prepare(to_workbook_files(self.mail.read(LANDING)), strict=True)

    def prepare(self, files: DataFrame, strict: bool = False) -> None:
        """Parse, label and route workbooks. If ``files`` is empty, no store gets any output."""
        if self._routed.exists():
            return
        if not self.ingest.exists():
            ingest_workbooks(files, self.ingest.path, self._settings.feed_sheet, strict)
        feed = self.ingest.read(FEED)
        labeller = Labeller.of(self._tables, self._settings.tracked_prefixes, feed)
        report = build_report(feed, labeller, self._run_date, keep=LINEAGE)
        stores = self._stores.limit(0) if files.isEmpty() else self._stores
        self._routed.replace(
            {_RUN_STORES: stores, _ROUTED_ROWS: route_in_order(report, stores)}
        )

    def write_workbooks(self, stores: DataFrame | None = None) -> None:
        """Write any missing workbooks, optionally limited to ``stores``."""
        routed_df = with_workbook_name(self.routed_rows())
        if stores is not None:
            routed_df = routed_df.join(stores, "store_name", "left_semi")
        existing_paths = [
            f"{self.reports.uri}/{name}" for name in self.reports.file_names()
        ]
        pending_df = routed_df.where(~workbook_path(self.reports).isin(existing_paths))
        write_workbooks(pending_df, self.reports.uri, report_layout(self._settings))

    def deliver(self) -> None:
        """Write the remaining workbooks, then publish the outbox. No-op if already published."""
        if self.outbox_folder.exists():
            return
        self.write_workbooks()
        row_counts = (
            self.routed_rows().groupBy("store_name").agg(count("*").alias("row_count"))
        )
        messages = build_outbox(
            self._routed.read(_RUN_STORES), row_counts, self._run_date
        )
        path = workbook_path(self.reports, "attachment_name")
        publish(
            messages.withColumn("attachment_path", path),
            RUN_OUTBOX,
            self.outbox_folder.uri,
        )

    def routed_rows(self) -> DataFrame:
        return self._routed.read(_ROUTED_ROWS)

    def outbox(self) -> DataFrame:
        """Return the queued messages, or an empty DataFrame if the run is incomplete."""
        if not self.outbox_folder.exists():
            return self._tables.spark.createDataFrame([], RUN_OUTBOX.struct)
        return read_published(self._tables.spark, RUN_OUTBOX, self.outbox_folder.uri)

    def workbook_rows(self) -> DataFrame:
        """Read the report rows back from the generated store workbooks."""
        layout = report_layout(self._settings)
        workbook_df = read_store_workbooks(self.routed_rows(), self.reports.uri, layout)
        return workbook_df.select(
            "store_name", "row_no", "attachment_name", *REPORT_COLUMNS
        )

    def summary(self) -> DataFrame:
        """Return one row per message, with its workbook's row counts by status."""
        counts = self.routed_rows().groupBy("store_name").agg(*count_statuses())
        status_date = status_date_of(self._run_date).alias("status_date")
        messages = (
            self.outbox()
            .join(counts, "store_name", "left")
            .fillna(0, list(STATUS_COUNTS))
        )
        return messages.select(
            "store_name",
            status_date,
            "mail_to",
            "subject",
            "attachment_name",
            *STATUS_COUNTS,
        )

    def unusable_files(self) -> DataFrame:
        """Return attachments that could not be decoded and files that could not be read."""
        skipped = self.mail.read(SKIPPED).withColumnRenamed("filename", "source_file")
        return self.ingest.read(REJECTED_FILES).unionByName(
            skipped.drop("entry_idx"), True
        )

    def empty_routes(self) -> DataFrame:
        """Return routes that matched no rows, for example because a vendor sent no data."""
        prefix_counts = self.routed_rows().groupBy("prefix").count()
        return enabled_routes(self._routed.read(_RUN_STORES)).join(
            prefix_counts, "prefix", "left_anti"
        )


def start_run(
    tables: Tables,
    run_date: date,
    config_name: str,
    output_dir: str,
    settings: Settings = Settings(),
    resume: bool = True,
    kind: str = "daily",
) -> Run:
    """Validate the config and resolve the run directory.

    With ``resume``, continue the latest attempt for the same date, config and kind, if any.
    Otherwise start a new attempt, which queues its own messages.
    """
    stores = require_stores(tables.routing_configs, config_name)
    run_dir = f"{output_dir}/{kind}/{run_date}_{quote(config_name, safe='')}"
    attempts = filter(str.isdecimal, Folder(tables.spark, run_dir).folder_names())
    last_attempt = max(map(int, attempts), default=0)
    folder = Folder(
        tables.spark,
        f"{run_dir}/{last_attempt if resume and last_attempt else last_attempt + 1}",
    )
    log.info(
        "%s the run in %s", "resuming" if folder.exists() else "starting", folder.uri
    )
    return Run(tables, stores, run_date, folder.create().uri, settings)


def run_daily(
    tables: Tables,
    run_date: date,
    config_name: str,
    output_dir: str,
    settings: Settings = Settings(),
    resume: bool = True,
) -> Run:
    """Run the job on the mailbox, or resume an interrupted run. Idempotent with ``resume``."""
    run = start_run(tables, run_date, config_name, output_dir, settings, resume)
    run.prepare_from_mail()
    run.deliver()
    return run


def run_on_folder(
    tables: Tables,
    input_dir: str,
    run_date: date,
    config_name: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> Run:
    """Run the job manually on a directory of workbooks, usually with a config that mails a tester.

    Every call starts a new attempt, since the input files may have changed.
    """
    files = list_files(tables.spark, input_dir)
    run = start_run(
        tables, run_date, config_name, output_dir, settings, resume=False, kind="trial"
    )
    run.prepare(files)
    run.deliver()
    return run
