"""Access to the folder of Parquet tables used as input by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import schemas


class Dataset:
    """Reads tables from ``<folder>/<name>.parquet`` using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def sales(self) -> DataFrame:
        return self._read("sales_lines", schemas.SALES_LINES)

    @property
    def item_map(self) -> DataFrame:
        return self._read("item_map", schemas.ITEM_MAP)

    @property
    def site_map(self) -> DataFrame:
        return self._read("site_map", schemas.SITE_MAP)

    @property
    def maps(self) -> tuple[DataFrame, DataFrame]:
        return self.item_map, self.site_map

    @property
    def map_edits(self) -> DataFrame:
        return self._read("map_edits", schemas.MAP_EDITS)

    @property
    def journal(self) -> DataFrame:
        """The journal written by previous runs."""
        return self._read("stored_journal", schemas.JOURNAL)

    @property
    def upload_files(self) -> DataFrame:
        """The upload files written by previous exports, one row per site and month."""
        return self._read("upload_files", schemas.UPLOAD_ARCHIVE)

    def archive(self, name: str) -> DataFrame:
        """Read a folder archive with one row per file, e.g. ``drop_files`` or ``month_books``."""
        return self._read(name, schemas.FILE_ARCHIVE)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
