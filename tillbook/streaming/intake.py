"""Watch a landing folder and ingest each new sales workbook once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.joins import lookup_join
from tillbook.schemas import (
    LINE_KEY,
    TIMESTAMP_NTZ,
    LONG,
    MONEY_TOTAL,
    SHEET_LINES,
    TEXT,
    build_schema,
)
from tillbook.sinks.table import BatchTable
from tillbook.sources.folder import Folder, stream_new_files, with_content
from tillbook.sources.sales_workbooks import scan_sales_workbooks
from tillbook.streaming import runner

INTAKE_LOG = build_schema(
    file_path=TEXT,
    status=TEXT,
    first_bad_row=LONG,
    error=TEXT,
    line_count=LONG,
    net=MONEY_TOTAL,
    batch_id=TEXT,
)


class WorkbookIntake:
    """Appends rows from accepted workbooks to ``lines`` and records every workbook in ``log``.

    Each file name is processed once, and files must arrive atomically, by a move or a rename.
    ``received_at`` is the file's modification time, so lines can be posted in nightly batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        lines_schema = build_schema(
            SHEET_LINES, received_at=TIMESTAMP_NTZ, batch_id=TEXT
        )
        self.lines = BatchTable(spark, f"{root}/sales_lines", lines_schema, LINE_KEY)
        self.log = BatchTable(spark, f"{root}/intake_log", INTAKE_LOG, ("file_path",))

    def start(
        self, folder: Folder, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. See ``runner.start`` for trigger behavior."""

        def process_batch(files: DataFrame, batch_no: int) -> None:
            if not files.isEmpty():
                self._take_in(files, folder, runner.batch_name(batch_no))

        files = stream_new_files(self.spark, folder)
        return runner.start(
            files,
            process_batch,
            f"{self.root}/progress/intake",
            "update",
            trigger_interval,
        )

    def _take_in(self, files: DataFrame, folder: Folder, batch_id: str) -> None:
        scan = scan_sales_workbooks(with_content(files, folder))
        arrival_times = files.select("file_path", "modified_at").toDF(
            "source_file", "received_at"
        )
        self.lines.store(
            lookup_join(scan.lines, arrival_times, ["source_file"]), batch_id
        )
        self.log.store(scan.outcomes, batch_id)
