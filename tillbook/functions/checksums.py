"""Row hashes and order-independent checksums for comparing datasets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CHECKSUM_TYPE = DecimalType(38, 0)


def row_hash(*columns: str) -> Column:
    """Hash the columns together with their null flags, since Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def rows_checksum(*columns: str) -> Column:
    """Sum the row hashes into a checksum, including those of duplicate rows."""
    return F.sum(row_hash(*columns).cast(CHECKSUM_TYPE))
