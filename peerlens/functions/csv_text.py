"""Parse CSV text stored in a column, where Spark's file reader cannot be used.

Fields are comma-delimited and records end in LF or CRLF. A double-quoted field may contain commas,
line breaks and doubled quotes. All quantifiers are possessive to prevent regex backtracking.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_STRICT_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_STRICT_FIELDS_TO_END_PATTERN = (
    rf"{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*+\r?\z"
)
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\ufeff|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split file content into records, keeping the header and skipping the BOM and empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def is_well_formed(line: Column) -> Column:
    """Check whether every quote either encloses a whole field or is doubled inside one."""
    return line.rlike(rf"\A\ufeff?+{_STRICT_FIELDS_TO_END_PATTERN}")


def is_complete_record(line: Column) -> Column:
    """Check whether a line is a complete record.

    A quote inside an unquoted field, as in ``5" disk``, is treated as a literal, unless removing
    one quote at the start of a field would make the line well-formed.
    """
    lenient_field = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
    ends_outside_quotes = line.rlike(
        rf"\A\ufeff?+{lenient_field}(?:,{lenient_field})*+\z"
    )
    is_lenient_match = ends_outside_quotes & remove_stray_quote(line).isNull()
    return ~line.contains('"') | is_well_formed(line) | is_lenient_match


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends inside a quoted field."""
    return line.rlike(
        rf'\A\ufeff?+(?:{_STRICT_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def remove_stray_quote(line: Column) -> Column:
    """Remove one field's leading quote if that makes the line well-formed, else return null."""
    stray_quote = rf'"(?={_STRICT_FIELDS_TO_END_PATTERN})'
    repaired = regexp_replace(
        line,
        rf"\A\ufeff?+((?:(?!{stray_quote}){_STRICT_FIELD_PATTERN},)*+){stray_quote}",
        "$1",
    )
    return nullif(repaired, line)


def count_delimiters(line: Column) -> Column:
    """Count the commas outside quotes."""
    return length(regexp_replace(line, r'"[^"]*+"?|[^",]++', ""))


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    matched = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), matched).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = regexp_replace(field, r'\A"|"\z', "")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header(text: Column) -> Column:
    """Return the unquoted column names from the first record, or null if there are no records."""
    header = nullif(regexp_extract(text, _RECORD_PATTERN, 0), lit(""))
    return transform(split_fields(header), unquote)
