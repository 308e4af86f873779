"""Explicit schemas and keys. Types are never inferred, so a site named ``007`` stays a string.

Amounts are signed: positive is a credit, negative a debit, and a balanced site-day sums to zero.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
REAL = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)
CENTS = DecimalType(28, 2)

LINE_KEY = ("source_file", "line_no")
SITE_DAY = ("site", "business_date")
SITE_MONTH = ("site", "period")


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SHEET_LINES = build_schema(
    source_file=TEXT,
    line_no=LONG,
    site=TEXT,
    end_date=TIMESTAMP_NTZ,
    item_name=TEXT,
    amount=MONEY,
)
SALES_LINES = build_schema(SHEET_LINES, received_at=TIMESTAMP_NTZ, sheet_account=TEXT)

ITEM_MAP = build_schema(row_no=LONG, item_name=TEXT, gl_account=TEXT, pwc=TEXT)
SITE_MAP = build_schema(row_no=LONG, site=TEXT, site_id=TEXT)
MAP_EDITS = build_schema(
    edit_id=LONG,
    edited_at=TIMESTAMP_NTZ,
    edit_kind=TEXT,
    item_name=TEXT,
    gl_account=TEXT,
    pwc=TEXT,
)

JOURNAL = build_schema(
    site=TEXT,
    period=TEXT,
    business_date=DATE,
    leg=INT,
    source_file=TEXT,
    line_no=LONG,
    site_id=TEXT,
    gl_account=TEXT,
    item_name=TEXT,
    pwc=TEXT,
    amount=MONEY,
)
SUMMARY = build_schema(
    site=TEXT, period=TEXT, section=INT, label=TEXT, amount=MONEY_TOTAL, row_pos=LONG
)
FINDINGS = build_schema(
    batch_id=TEXT,
    kind=TEXT,
    source_file=TEXT,
    line_no=LONG,
    site=TEXT,
    business_date=DATE,
    item_name=TEXT,
    amount=CENTS,
    message=TEXT,
)
UPLOAD = build_schema(
    record=TEXT,
    account=TEXT,
    accntg_date=TEXT,
    journal=INT,
    ref_1=TEXT,
    ref_2=TEXT,
    description=TEXT,
    debit=MONEY,
    credit=MONEY,
    accrual_or_cash=INT,
)

FILE_ARCHIVE = build_schema(file_path=TEXT, modified_at=TIMESTAMP_NTZ, file_bytes=BYTES)
UPLOAD_ARCHIVE = build_schema(
    site=TEXT, period=TEXT, modified_at=TIMESTAMP_NTZ, file_bytes=BYTES
)

# Maps each column name to its header in a point-of-sale export.
SALES_HEADERS = {
    "site": "Site",
    "end_date": "End Date",
    "item_name": "(Item) Name",
    "amount": "Amount",
}

# Maps each column name to its upload header, in the order the ledger's import expects.
UPLOAD_HEADERS = {
    "record": "RECORD",
    "account": "ACCOUNT",
    "accntg_date": "ACCNTG DATE",
    "journal": "JOURNAL",
    "ref_1": "REF 1",
    "ref_2": "REF 2",
    "description": "DESCRIPTION",
    "debit": "DEBIT",
    "credit": "CREDIT",
    "accrual_or_cash": "ACCRUAL OR CASH",
}
