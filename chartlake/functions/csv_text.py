"""Split CSV strings into records and fields using the flat export's exact dialect.

Fields are comma-delimited. Double-quoted fields may contain commas, line breaks and doubled quotes,
and a backslash is not an escape character. Records end in LF or CRLF. Spark's built-in CSV reader
cannot handle mixed line endings in one file without altering quoted text, and fails the whole job
on a record with too many fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?(?:[^,\r\n]++|\r(?!\n))*+"
_BOM_PATTERN = r"\A\x{FEFF}"
_RECORD_PATTERN = (
    rf"\G(?:{_BOM_PATTERN})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping the header, BOM, line endings and blank lines."""
    return F.slice(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), 2, 2**30)


def split_fields(record: Column | str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(
        concat(lit(","), record), lit(rf"\G,({_FIELD_PATTERN})"), 1
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    unquoted = replace(
        regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )
