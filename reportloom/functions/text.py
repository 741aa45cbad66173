"""Column expressions for report text: CSV records, cells, labelled values and dates.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV record, which may be empty: quoted segments (which may hold commas, line
# breaks and doubled quotes, or run unclosed to the end of the text) and unquoted
# runs, up to the next LF or CRLF outside quotes. Nothing follows a final line break.
RECORD_PATTERN = r'(?!\z)((?:"[^"]*+(?:"|\z)|[^"\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)'

# One cell of a record: starts at the beginning of the record or right after
# a comma, and runs to the next comma outside quotes.
CELL_PATTERN = r'(?:^|(?<=,))((?:"[^"]*+(?:"|\z)|[^,"]++)*+)'


def split_cells(record: Column) -> Column:
    """Splits one raw CSV record into its raw cells (quotes still present)."""
    return F.regexp_extract_all(record, F.lit(CELL_PATTERN), 1)


def split_records(body: Column) -> Column:
    """Splits a whole report text into its raw CSV records, in body order."""
    return F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1)


def clean_cell(c: Column) -> Column:
    """Deletes LF, CR and tab characters; nothing else changes."""
    return F.translate(c, "\n\r\t", "")


def record_cells(record: Column) -> Column:
    """Parses a raw record into cleaned cells: unquoted, `NA` as null, LF/CR/tab deleted."""
    raw = split_cells(record)

    def one(x: Column) -> Column:
        quoted = x.startswith('"')
        closed = (F.length(x) >= 2) & x.endswith('"')
        inner = F.when(closed, F.substring(x, F.lit(2), F.length(x) - 2)).otherwise(
            F.substring(x, F.lit(2), F.length(x))
        )
        value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)
        return clean_cell(value)

    # In a second pass, as one expression would clean each cell twice.
    return F.transform(F.transform(raw, one), lambda c: F.when(c != "NA", c))


def joined_record(cells: Column, null_as: str | None = None) -> Column:
    """A record's cells in upper case, each followed by `_`: the text in which labelled values are looked up.

    Null cells are skipped, or written as `null_as` when it is given.
    """
    joined = F.array_join(cells, "_") if null_as is None else F.array_join(cells, "_", null_as)
    return F.upper(F.concat(joined, F.lit("_")))


def after(text: Column, label: str) -> Column:
    """What follows the first occurrence of a label; null without it."""
    at = F.locate(label, text)
    return F.when(at > 0, F.substring(text, at + len(label), F.length(text)))


def labelled(text: Column, *labels: str) -> Column:
    """The value after the given labels, which follow each other in a joined record, up to the end of its cell."""
    for label in labels:
        text = after(text, label)
    return F.substring_index(text, "_", 1)


def parse_compact_date(text: Column) -> Column:
    """`yyyyMMdd` text to a date; null when absent or not a valid calendar date."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def parse_iso_date(text: Column) -> Column:
    """`yyyy-MM-dd` text to a date; null when absent or not a valid calendar date."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
