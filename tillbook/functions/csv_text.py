"""Column expressions for strict CSV (RFC 4180) parsing and formatting.

Spark's CSV reader requires the same column order in every file and tolerates malformed quoting.
Till exports vary in column order, and rejecting financial data is safer than misparsing it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MONEY

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def quote_field(text: Column) -> Column:
    """Quote and escape a CSV field only if it contains a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = F.greatest(*[text.contains(char) for char in ',"\r\n'])
    return F.when(needs_quotes, quoted).otherwise(text)


def join_fields(*fields: Column) -> Column:
    """Join already escaped fields into a CSV record. Nulls become empty fields."""
    return F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in fields])


def split_records(content: Column) -> Column:
    """Split file bytes into records, skipping blank lines. Return null for invalid CSV or UTF-8."""
    text = content.cast("string")
    text = F.when(text.startswith("\N{BOM}"), F.substr(text, F.lit(2))).otherwise(text)
    is_valid_csv = F.is_valid_utf8(text) & text.rlike(
        rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\r?\z"
    )
    return F.when(is_valid_csv, F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0))


def parse_amount_field(text: Column) -> Column:
    """Parse a plain decimal string as ``MONEY``. Return null if it is invalid or does not fit."""
    return F.when(text.rlike(r"\A-?[0-9]{1,14}(\.[0-9]{1,4})?\z"), text.try_cast(MONEY))


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field. Return null if it is empty."""
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_well_formed(
    line: Column, starts_in_quotes: Column, ends_in_quotes: Column
) -> Column:
    """Check whether a line, which may start or end inside a quoted field, is valid CSV."""
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), line, F.when(ends_in_quotes, '"')
    )
    is_plain = ~(line.contains('"') | line.contains("\r"))
    return is_plain | balanced_line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )
