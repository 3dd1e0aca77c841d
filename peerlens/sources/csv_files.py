"""Parallel splitting of CSV files of any size into records, tolerating malformed quoting.

Spark's reader can either split a file or support line breaks in quoted fields, and in multiline
mode one stray quote consumes the rest of the file. Files are therefore read as lines, and a quoted
field may span lines only if the result is a well-formed record. Otherwise the line that opens the
quote is flagged as malformed, and the next record starts on the following line.

Records have the ordering columns ``file``, ``split`` and ``line``, plus ``record`` and ``is_broken``.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from peerlens.functions import csv_text
from peerlens.operators.lookup import LookupTable
from peerlens.runtime import checkpoint

# A quote still open after this many lines is treated as unclosed, which bounds the record size.
MAX_RECORD_LINES = 10_000
# For reads with a record limit: the maximum total size of a batch of small files, and the maximum
# lines a single task reads from a large file before falling back to a full parallel scan.
MAX_RUN_BYTES = 64 * 2**20
MAX_LEADING_LINES = 5_000_000

_SPLIT_KEYS = ["file", "split"]


def read_lines(
    spark: SparkSession, path: str, files: tuple[str, str] | None = None
) -> DataFrame:
    """Read each line under a path as ``text``, optionally within an inclusive range of file paths."""
    lines = spark.read.text(path, lineSep="\n")
    if files is not None:
        lines = lines.filter(col("_metadata.file_path").between(*files))
    return lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records, including headers. For malformed records, ``line`` is the line number.

    An initial scan finds the files containing a line that is not a complete record. Only those
    files are checkpointed and merged; the others are never shuffled.
    """
    lines = read_lines(spark, path)
    files_to_merge = (
        lines.filter(~csv_text.is_complete_record(col("text")))
        .select("file")
        .distinct()
    )
    files_to_merge = LookupTable(
        files_to_merge.withColumn("is_troubled", lit(True)),
        ["file"],
        n_files="count(*)",
    )
    if not files_to_merge.figures.n_files:
        return _lines_to_records(lines, lit(False))
    flagged_lines = files_to_merge.attach_to(lines)
    single_line_records = _lines_to_records(
        flagged_lines.filter("is_troubled IS NULL"), lit(False)
    )
    return single_line_records.union(
        merge_multiline_records(
            flagged_lines.filter("is_troubled").select(*lines.columns)
        )
    )


def read_leading_records(spark: SparkSession, path: str, limit: int) -> DataFrame:
    """Read the first ``limit`` data records plus headers; extra records may be returned.

    Files are read in name order, and large files split by split, until the limit is reached. The
    remaining input is never opened.
    """
    batches = []
    for first_file, last_file in _iter_file_batches(spark, path):
        lines = read_lines(spark, path, (first_file, last_file))
        n_lines = limit + 2 * MAX_RECORD_LINES
        while True:
            can_truncate = first_file == last_file and n_lines <= MAX_LEADING_LINES
            head = (
                checkpoint(lines.coalesce(1).limit(n_lines)) if can_truncate else lines
            )
            records = merge_multiline_records(head)
            is_truncated = can_truncate and head.count() == n_lines
            if is_truncated:
                # A quote opened near the truncation point may be closed by a line not yet read.
                records = records.filter(col("line") <= n_lines - MAX_RECORD_LINES)
            records = checkpoint(records)
            n_records = drop_header_rows(
                records, LookupTable(extract_headers(records), ["file"])
            ).count()
            if n_records >= limit or not is_truncated:
                break
            n_lines *= 4
        batches = [*batches, records]
        limit = limit - n_records
        if limit <= 0:
            break
    return reduce(DataFrame.union, batches) if batches else read_records(spark, path)


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of whole files into records. ``line`` is each record's 1-based start line."""
    lines = checkpoint(lines)
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("n"), F.min("line").alias("first_id")
    )
    line_offset = zeroifnull(_over_preceding_splits(F.sum("n"))) - col("first_id") + 1
    lines = (
        LookupTable(
            splits.select(*_SPLIT_KEYS, line_offset.alias("shift")), _SPLIT_KEYS
        )
        .attach_to(lines)
        .selectExpr(*_SPLIT_KEYS, "line + shift AS line", "text")
    )
    span_lines = _find_multiline_spans(lines).selectExpr(
        "file", "opening", "explode(sequence(opening, line)) line"
    )
    lines = LookupTable(span_lines, ["file", "line"]).attach_to(lines)
    text = expr(r"array_join(sort_array(collect_list(struct(line, text))).text, '\n')")
    multiline_records = (
        lines.filter("opening IS NOT NULL")
        .groupBy("file", col("opening").alias("line"))
        .agg(F.min("split").alias("split"), _strip_bom_and_cr(text).alias("record"))
        .withColumn("is_broken", lit(False))
    )
    is_broken = ~csv_text.is_complete_record(col("text"))
    return _lines_to_records(lines.filter("opening IS NULL"), is_broken).unionByName(
        multiline_records
    )


def extract_headers(records: DataFrame) -> DataFrame:
    """Return the first record of each file as ``header``."""
    return records.groupBy("file").agg(
        expr("min_by(record, struct(split, line)) AS header")
    )


def drop_header_rows(records: DataFrame, header_lookup: LookupTable) -> DataFrame:
    """Join per-file metadata and drop every row that matches its file's header, including repeats."""
    return header_lookup.attach_to(records).filter("record IS DISTINCT FROM header")


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Add ``record_no``, which is 0 for a file's header."""
    return _with_running_sums(records, n=lit(1)).selectExpr(
        "* EXCEPT (n)", "n - 1 AS record_no"
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Find the first line (``opening``) and last line (``line``) of each multiline record.

    A *stop* is a line that an open quoted field cannot continue through. Every line that opens a
    quote is also a stop, so a multiline record spans two consecutive stops. A span is ambiguous if
    its first line matches the header's field count once a stray quote is removed. It is then kept
    only if it reaches that field count too, and its last line does not open another span that does.
    Where the remaining spans form a chain with shared endpoints, every other span is kept.
    """
    text = col("text")
    continuation = concat(lit('"'), "text")
    quoted_lines = lines.filter(text.contains('"')).select(
        *_SPLIT_KEYS,
        "line",
        when(csv_text.has_unclosed_quote(text), csv_text.count_delimiters(text)).alias(
            "before_opening"
        ),
        csv_text.count_delimiters(csv_text.remove_stray_quote(text)).alias("if_stray"),
        (~csv_text.has_unclosed_quote(continuation)).alias("is_stop"),
        csv_text.is_well_formed(continuation).alias("closes"),
        csv_text.count_delimiters(continuation).alias("added"),
    )
    running_counts = _with_running_sums(
        quoted_lines, stop_no=expr("int(is_stop)"), so_far=col("added")
    )
    header_widths = extract_headers(_lines_to_records(lines, lit(False)))
    header_widths = header_widths.select(
        "file", csv_text.count_delimiters(col("header")).alias("wanted")
    )
    stops = checkpoint(
        LookupTable(header_widths, ["file"]).attach_to(running_counts.filter("is_stop"))
    )
    span_starts = stops.filter("before_opening IS NOT NULL").selectExpr(
        "file",
        "stop_no + 1 AS stop_no",
        "line AS opening",
        "before_opening - so_far AS lead",
        "if_stray <=> wanted AS in_doubt",
    )
    closed_spans = (
        stops.filter("closes")
        .join(span_starts, ["file", "stop_no"])
        .filter(f"line - opening < {MAX_RECORD_LINES}")
        .selectExpr("*", "lead + so_far >= wanted AS is_full")
    )
    conflicts = closed_spans.filter("is_full").selectExpr(
        "file", "stop_no - 1 AS stop_no", "true AS rival"
    )
    candidates = (
        closed_spans.join(conflicts, ["file", "stop_no"], "left")
        .filter("NOT in_doubt OR (is_full AND rival IS NULL)")
        .select(*_SPLIT_KEYS, "line", "opening", "stop_no")
    )
    chained_spans = _with_running_sums(candidates, span_no=lit(1)).selectExpr(
        "*", "stop_no - span_no AS chain"
    )
    chain_starts = chained_spans.groupBy("file", "chain").agg(
        F.min("stop_no").alias("first_stop")
    )
    chained_spans = LookupTable(chain_starts, ["file", "chain"]).attach_to(
        chained_spans
    )
    return chained_spans.filter("(stop_no - first_stop) % 2 = 0")


def _with_running_sums(rows: DataFrame, **terms: Column) -> DataFrame:
    """Add per-file running sums in line order, computed per split and offset by earlier splits' totals."""
    rows = checkpoint(rows.withColumns(terms))
    split_totals = rows.groupBy(*_SPLIT_KEYS).agg(
        *(F.sum(name).alias(name) for name in terms)
    )
    offsets = (
        zeroifnull(_over_preceding_splits(F.sum(name))).alias(f"_{name}")
        for name in terms
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    return (
        LookupTable(split_totals.select(*_SPLIT_KEYS, *offsets), _SPLIT_KEYS)
        .attach_to(rows)
        .withColumns(
            {name: col(f"_{name}") + F.sum(name).over(split_window) for name in terms}
        )
        .select(*rows.columns)
    )


def _over_preceding_splits(aggregate: Column) -> Column:
    file_window = Window.partitionBy("file").orderBy("split")
    return aggregate.over(file_window.rowsBetween(Window.unboundedPreceding, -1))


def _iter_file_batches(spark: SparkSession, path: str) -> Iterator[tuple[str, str]]:
    """Yield the first and last path of each batch: consecutive small files or one large file."""
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )
    batch, n_bytes = None, 0
    for file_path, size in listing.orderBy("file_path").toLocalIterator():
        if batch and n_bytes + size > MAX_RUN_BYTES:
            yield batch
            batch, n_bytes = None, 0
        batch = (batch[0] if batch else file_path, file_path)
        n_bytes = n_bytes + size
    if batch:
        yield batch


def _lines_to_records(lines: DataFrame, is_broken: Column) -> DataFrame:
    non_empty_lines = lines.filter(~col("text").isin("", "\r", "﻿", "﻿\r"))
    record = _strip_bom_and_cr(col("text")).alias("record")
    return non_empty_lines.select(
        *_SPLIT_KEYS, "line", record, is_broken.alias("is_broken")
    )


def _strip_bom_and_cr(text: Column) -> Column:
    """Strip a leading byte order mark and the trailing CR of a CRLF line ending."""
    has_bom_or_cr = text.startswith("﻿") | text.endswith("\r")
    return when(has_bom_or_cr, regexp_replace(text, r"\A﻿|\r\z", "")).otherwise(text)
