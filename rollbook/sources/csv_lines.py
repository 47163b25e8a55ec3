"""Parallel assembly of CSV records from lines, with support for line breaks in quoted fields.

Spark's ``multiLine`` mode reads each file in a single task. This module reads files as splittable text instead.
The quote state at the end of a line depends only on the line and its starting state, so each chunk of a file is
summarized locally and only the summaries are scanned in order. Lines are shuffled only in chunks that overlap a
multi-line record (flagged as ``tangled``). A file that fits in one split needs no shuffle.

A record is malformed (``broken``) if a quoted field is unterminated or is followed by anything other than a comma
or the end of the line. Its lines stay separate rows, so an unterminated quote causes neither data loss nor an
oversized record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions import csv_text
from rollbook.sources.listing import listing_in_few_tasks
from rollbook.sources.scratch import materialize, materialize_with_metrics
from rollbook.sources.storage import escape_glob

_LINES_PER_PIECE = 16_384
_CHUNK_KEYS = ["uri", "split", "part"]
_BYTE_ORDER_MARK = "\ufeff"
# Regular expressions would replace invalid UTF-8 bytes. This encoding maps every byte to one character.
_RAW_BYTES_ENCODING = "ISO-8859-1"


def read_lines(
    spark: SparkSession, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    """Read one row per line, with file metadata. ``line_no`` is unique, and consecutive within a split."""
    with listing_in_few_tasks(spark):
        text_df = spark.read.text(
            [escape_glob(path) for path in paths], lineSep="\n", **options
        )
    return text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def uri_to_listing_path() -> Column:
    """Decode ``uri`` into the path format used by file listings."""
    return F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("path")


def strip_carriage_return(text: Column) -> Column:
    """Strip the trailing carriage return of a CRLF ending. Operates on bytes, so invalid UTF-8 is preserved."""
    stripped = (
        text.cast("binary").substr(F.lit(1), F.octet_length(text) - 1).cast("string")
    )
    return F.when(text.endswith("\r"), stripped).otherwise(text)


def parse_whole_file_records(files: DataFrame, verbatim: bool = False) -> DataFrame:
    """Parse records from one row per file, holding its ``uri``, ``file_bytes`` and all its ``lines``.

    The output matches `RecordAssembler.numbered_records`.
    """

    def normalize_line_ending(text: Column) -> Column:
        return text if verbatim else strip_carriage_return(text)

    def build_row(index: Column, text: Column, is_malformed: Column) -> Column:
        return F.struct(
            (index + 1).cast("long").alias("first_line"),
            text.alias("text"),
            is_malformed.alias("broken"),
        )

    def to_line_entries(record: Column) -> Column:
        """Return one entry per line of a record: the row that starts on that line, or null if none does."""
        lines = F.split(record, "\n")
        is_malformed = csv_text.ends_inside_quotes(
            record
        ) | csv_text.has_text_after_quote(normalize_line_ending(record))
        per_line = F.transform(
            lines,
            lambda line: F.struct(line.alias("text"), F.lit(True).alias("broken")),
        )
        merged = F.array(F.struct(record.alias("text"), F.lit(False).alias("broken")))
        padding = F.array_repeat(F.lit(None), F.size(lines) - 1)
        return (
            F.when(is_malformed, per_line)
            .when(record.contains("\n"), F.concat(merged, padding))
            .otherwise(merged)
        )

    def entry_to_row(entry: Column, index: Column) -> Column:
        return build_row(
            index,
            F.encode(entry["text"], _RAW_BYTES_ENCODING).cast("string"),
            entry["broken"],
        )

    text = F.array_join("lines", "\n")
    records = csv_text.split_records(F.decode(text.cast("binary"), _RAW_BYTES_ENCODING))
    assembled_rows = F.filter(
        F.transform(F.flatten(F.transform(records, to_line_entries)), entry_to_row),
        lambda row: row["text"].isNotNull(),
    )
    single_line_rows = F.transform(
        "lines",
        lambda line, index: build_row(
            index, line, csv_text.has_text_after_quote(normalize_line_ending(line))
        ),
    )
    rows = F.when(
        F.exists("lines", csv_text.ends_inside_quotes), assembled_rows
    ).otherwise(single_line_rows)
    has_bom = F.octet_length(text) + 1 < F.col("file_bytes")
    numbered = (
        files.select(uri_to_listing_path(), has_bom.alias("had_mark"), "lines")
        .select("path", "had_mark", F.posexplode(rows).alias("index", "row"))
        .select(
            "path",
            "had_mark",
            (F.col("index") + 1).cast("long").alias("record_no"),
            "row.*",
        )
    )
    return _published(numbered, verbatim, F.col("record_no"))


def _published(df: DataFrame, verbatim: bool, *extra_columns: Column) -> DataFrame:
    text = F.col("text")
    text_with_bom = F.when(
        F.col("had_mark") & (F.col("first_line") == 1),
        F.concat(F.lit(_BYTE_ORDER_MARK), text),
    )
    text = text_with_bom.otherwise(text) if verbatim else strip_carriage_return(text)
    return df.select(
        "path", *extra_columns, "first_line", text.alias("record_text"), "broken"
    )


class RecordAssembler:
    """Assemble CSV records from `read_lines` output. BOMs and CRLF endings are preserved only if ``verbatim``."""

    def __init__(self, lines: DataFrame, verbatim: bool = False) -> None:
        self._verbatim = verbatim
        self._lines = materialize(
            lines.withColumn("part", F.expr(f"line_no div {_LINES_PER_PIECE}"))
        )
        self._pieces, metrics = materialize_with_metrics(
            _pieces(self._lines), tangled=F.count_if("tangled")
        )
        self._tangled = self._tangled_records() if metrics["tangled"] else None

    def records(self) -> DataFrame:
        """Return records with ``path``, ``first_line`` (1-based), ``record_text`` and ``broken``."""
        single_line_records = self._published(self._plain_records(self._pieces))
        return (
            single_line_records
            if self._tangled is None
            else single_line_records.union(self._published(self._tangled))
        )

    def numbered_records(self) -> DataFrame:
        """Return `records` with ``record_no``: ``first_line`` minus the continuation lines of earlier records."""
        if self._tangled is None:
            return self._published(
                self._plain_records(self._pieces),
                F.col("first_line").alias("record_no"),
            )

        def count_prior_continuations(window: WindowSpec) -> Column:
            return F.zeroifnull(
                F.sum("absorbed").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                )
            )

        totals = self._tangled.groupBy(*_CHUNK_KEYS).agg(
            F.sum("absorbed").alias("absorbed")
        )
        chunks = self._pieces.join(totals, _CHUNK_KEYS, "left").withColumn(
            "earlier", count_prior_continuations(_file_window())
        )
        record_no = F.col("first_line") - F.col("earlier")
        assembled = self._tangled.join(
            chunks.select(*_CHUNK_KEYS, "earlier"), _CHUNK_KEYS
        )
        return self._published(
            self._plain_records(chunks), record_no.alias("record_no")
        ).union(
            self._published(
                assembled,
                (record_no - count_prior_continuations(_chunk_window())).alias(
                    "record_no"
                ),
            )
        )

    def _published(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        return _published(df, self._verbatim, *extra_columns)

    def _ended(self, text: Column) -> Column:
        return text if self._verbatim else strip_carriage_return(text)

    def _lines_of(self, chunks: DataFrame) -> DataFrame:
        return self._lines.join(chunks, _CHUNK_KEYS).withColumn(
            "first_line", F.col("line_no") + F.col("shift")
        )

    def _plain_records(self, chunks: DataFrame) -> DataFrame:
        is_malformed = csv_text.has_text_after_quote(self._ended(F.col("line")))
        return self._lines_of(chunks.filter(~F.col("tangled"))).withColumns(
            {"text": F.col("line"), "broken": is_malformed}
        )

    def _tangled_records(self) -> DataFrame:
        lines = materialize(self._tangled_lines())
        is_multiline = F.col("continues") | F.col("goes_on")
        spans_chunks = F.col("carried") | F.col("open")
        fragments, metrics = materialize_with_metrics(
            _build_record_fragments(lines.filter(is_multiline)),
            crossing=F.count_if(spans_chunks),
        )
        if metrics["crossing"]:
            fragments = fragments.filter(~spans_chunks).unionByName(
                materialize(_merge_record_fragments(fragments.filter(spans_chunks)))
            )
        texts = F.when(F.col("broken"), F.col("lines")).otherwise(
            F.array(F.array_join("lines", "\n"))
        )
        continuation_count = F.when(F.col("broken"), 0).otherwise(F.size("lines") - 1)
        exploded = fragments.withColumn("absorbed", continuation_count).select(
            "*", F.posexplode_outer(texts).alias("offset", "text")
        )
        assembled = exploded.withColumn(
            "first_line", F.col("first_line") + F.col("offset")
        )
        single_line_records = lines.filter(~is_multiline).withColumns(
            {"text": F.col("line"), "absorbed": F.lit(0)}
        )
        columns = [
            *_CHUNK_KEYS,
            "path",
            "had_mark",
            "first_line",
            "text",
            "broken",
            "absorbed",
        ]
        return assembled.select(*columns).union(single_line_records.select(*columns))

    def _tangled_lines(self) -> DataFrame:
        """Return the lines of chunks that overlap a multi-line record, with continuation flags.

        ``continues`` marks a line that starts inside quotes, and ``goes_on`` one that ends inside quotes.
        """
        line = F.col("line")
        is_continuation = F.col("continues")
        standalone_line = F.when(is_continuation, F.concat(F.lit('"'), line)).otherwise(
            line
        )
        return (
            _accumulate_quote_transitions(
                self._lines_of(self._pieces.filter("tangled")).withColumns(
                    _line_quote_transitions()
                ),
                _chunk_window(),
            )
            .withColumn(
                "goes_on",
                F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(
                    F.col("if_outside")
                ),
            )
            .withColumn(
                "continues",
                F.coalesce(F.lag("goes_on").over(_chunk_window()), "begins_inside"),
            )
            .withColumn("fragment", F.count_if(~is_continuation).over(_chunk_window()))
            .withColumn(
                "broken", csv_text.has_text_after_quote(self._ended(standalone_line))
            )
            .select(
                *_CHUNK_KEYS,
                "path",
                "had_mark",
                "fragment",
                "first_line",
                "line",
                "broken",
                "continues",
                "goes_on",
            )
        )


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    """Group lines into one fragment per record and chunk.

    ``carried`` marks a fragment continued from the previous chunk, and ``open`` one that ends inside quotes.
    """
    return lines.groupBy(*_CHUNK_KEYS, "path", "had_mark", "fragment").agg(
        F.min("first_line").alias("first_line"),
        F.sort_array(F.collect_list(F.struct("first_line", "line")))["line"].alias(
            "lines"
        ),
        F.bool_or("broken").alias("broken"),
        F.bool_and("continues").alias("carried"),
        F.bool_and("goes_on").alias("open"),
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("uri").orderBy("split", "part")


def _chunk_window() -> WindowSpec:
    return Window.partitionBy(*_CHUNK_KEYS).orderBy("first_line")


def _line_quote_transitions() -> dict[str, Column]:
    """Return whether a line ends inside quotes for each starting state (outside or inside quotes).

    A line, like any longer text, either preserves the quote state, toggles it, or resets it to a fixed value.
    """
    line = F.col("line")
    stays_inside = ~line.contains('"') | csv_text.ends_inside_quotes(
        F.concat(F.lit('"'), line)
    )
    return {"if_outside": csv_text.ends_inside_quotes(line), "if_inside": stays_inside}


def _build_quote_transitions(
    reset_state: Column, is_toggled: Column
) -> dict[str, Column]:
    """Build quote transitions from the last ``reset_state`` (null if never reset), inverted if ``is_toggled``."""
    initial_states = {"if_outside": False, "if_inside": True}
    return {
        name: F.coalesce(reset_state, F.lit(state)) != is_toggled
        for name, state in initial_states.items()
    }


def _accumulate_quote_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace the quote transition of each line or chunk with the cumulative transition through its end."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    is_toggled = F.col("flipped")
    return (
        transitions.withColumn(
            "flipped",
            F.bit_xor((if_outside & ~if_inside).cast("int")).over(running_window) == 1,
        )
        .withColumn(
            "forced",
            F.last(
                F.when(if_outside == if_inside, if_outside != is_toggled),
                ignorenulls=True,
            ).over(running_window),
        )
        .withColumns(_build_quote_transitions(F.col("forced"), is_toggled))
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Summarize each chunk of lines.

    ``begins_inside`` is its starting quote state, ``tangled`` flags overlap with a multi-line record, and
    ``shift`` is the offset that converts ``line_no`` to a line number within the file.
    """
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    summaries = (
        lines.withColumns(_line_quote_transitions())
        .groupBy(*_CHUNK_KEYS, "file_bytes")
        .agg(
            F.min("line_no").alias("first_no"),
            F.count("*").alias("lines"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
            F.bool_or(if_outside).alias("opens"),
            F.max(
                F.when(
                    if_outside == if_inside,
                    F.struct("line_no", if_outside.alias("state")),
                )
            ).alias("forcing"),
            F.collect_list(F.when(if_outside & ~if_inside, F.col("line_no"))).alias(
                "flips"
            ),
        )
    )
    toggles_after_reset = F.filter(
        "flips", lambda line_no: line_no > F.coalesce("forcing.line_no", F.lit(-1))
    )
    cumulative = _accumulate_quote_transitions(
        summaries.withColumns(
            _build_quote_transitions(
                F.col("forcing.state"), F.size(toggles_after_reset) % 2 == 1
            )
        ),
        _file_window(),
    )
    return cumulative.withColumn(
        "begins_inside", F.lag("if_outside", default=False).over(_file_window())
    ).select(
        *_CHUNK_KEYS,
        uri_to_listing_path(),
        "begins_inside",
        (F.col("begins_inside") | F.col("opens")).alias("tangled"),
        (
            F.sum("lines").over(_file_window()) - F.col("lines") + 1 - F.col("first_no")
        ).alias("shift"),
        # Spark silently strips the BOM, so it can only be detected from the file size.
        (F.sum("bytes").over(Window.partitionBy("uri")) < F.col("file_bytes")).alias(
            "had_mark"
        ),
    )


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    """Merge the fragments of each well-formed record that spans chunks. A chunk has at most two such fragments."""
    start_line = F.last(
        F.when(~F.col("carried"), F.col("first_line")), ignorenulls=True
    )
    record_window = Window.partitionBy("uri", "start")
    is_malformed = F.bool_or("broken").over(record_window) | F.bool_and("open").over(
        record_window
    )
    with_start = fragments.withColumn(
        "start", start_line.over(Window.partitionBy("uri").orderBy("first_line"))
    )
    record_flags = with_start.select(
        "uri", "first_line", "start", is_malformed.alias("broken")
    )
    group_key = F.when(F.col("broken"), F.col("first_line")).otherwise(F.col("start"))
    first_fragment = F.min_by(
        F.struct(*(name for name in fragments.columns if name != "lines")), "first_line"
    )
    lines = F.flatten(
        F.sort_array(F.collect_list(F.struct("first_line", "lines")))["lines"]
    )
    flagged = fragments.drop("broken").join(record_flags, ["uri", "first_line"])
    return (
        flagged.groupBy("uri", group_key)
        .agg(first_fragment.alias("first"), lines.alias("lines"))
        .select("first.*", "lines")
    )
