"""Parallel reads of large CSV and JSON files whose records may contain the record separator.

Spark divides a file into splits, and each split into fragments at every separator. Whether a fragment ends a record
depends on all preceding quotes and brackets, so each split is parsed for both possible initial states: outside and
inside quotes. One summary row per split is then enough to resolve the actual state and reassemble the records.

No value is ever larger than a record. The cost is one shuffle and one temporary table of the file's text. CSV reads
that do not need ordering are cheaper: ``multiline_csv`` excludes files with one record per line, and for the remaining
files ``unordered_csv_records`` shuffles only the blocks of lines around a quoted line break.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    length,
    lit,
    ltrim,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from fairweather.functions.documents import parse_json
from fairweather.operators.joins import lookup
from fairweather.session import materialize_to_parquet

# Without a limit, an unclosed quote would turn the rest of the file into a single record.
MAX_RECORD_BYTES = 64 << 20
BLOCK_LINES = 1024
_SPLIT_KEYS = ["path", "split"]
_FILE_METADATA_FIELDS = {
    "path": "file_path",
    "name": "file_name",
    "size": "file_size",
    "split": "file_block_start",
}
_OUTSIDE, _INSIDE = _STATES = (0, 1)

_CSV_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
# A quote only opens a quoted value at the start of a field.
_CSV_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_CSV_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_CSV_QUOTED_PATTERN}\z'
)
# In line mode, Spark would split a record at a bare carriage return and drop one made up only of control characters.
_CSV_MISPARSED_LINE_PATTERN = r"\r(?!\z)|\A *+(?!\r)[\x00-\x20]++\z"
_JSON_NON_STRUCTURAL_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|(").*|[^"\[\]{}]++'
# An array element must be followed by a comma and another element, or by the closing bracket.
_JSON_CONTINUATION_PATTERN = r"\A[ \t\r\n]*+(?:,(?![ \t\r\n]*+\])|(?=\]))"


def _extract_csv_structure(text: Column) -> Column:
    return when(text.rlike(_CSV_UNCLOSED_QUOTE_PATTERN), '"').otherwise("")


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_CSV_UNCLOSED_QUOTE_PATTERN)


def _is_misparsed_line(line: Column) -> Column:
    # Run the cheap checks first so that most lines skip the regex.
    return (line.contains("\r") | (line < "!")) & line.rlike(
        _CSV_MISPARSED_LINE_PATTERN
    )


def _extract_json_structure(text: Column) -> Column:
    return regexp_replace(text, _JSON_NON_STRUCTURAL_PATTERN, "$1")


def _preceding_rows_window(order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_splits_window() -> WindowSpec:
    return (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over_window(value_col: Column | str, window: WindowSpec) -> Column:
    return coalesce(F.sum(value_col).over(window), lit(0))


def _map_parser_states(func: Callable[[int], Column]) -> Column:
    return array(*map(func, _STATES))


def _propagate_parser_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Propagate the quote state and nesting depth across consecutive text segments.

    Each input row has ``n_bytes``, plus ``ends`` and ``nests`` arrays indexed by its own initial state. In the output,
    both arrays and the new ``begins`` and ``depth`` are indexed by the initial state of the window's first row.
    The new ``start`` column is the row's byte offset.
    """
    ends = col("ends")
    flips = col("flips")
    begins = col("begins")
    # A row either preserves the state, flips it, or resets it to a fixed value regardless of its initial state.
    last_reset = last(
        when(ends[_OUTSIDE] == ends[_INSIDE], ends[_OUTSIDE] + flips), ignorenulls=True
    ).over(window)

    def reindex_by_initial_state(name: str) -> Column:
        return _map_parser_states(lambda state: col(name)[begins[state]])

    return (
        df.withColumn("flips", count_if(ends[_OUTSIDE] > ends[_INSIDE]).over(window))
        .withColumn(
            "begins",
            _map_parser_states(
                lambda state: ((coalesce(last_reset, lit(state)) + flips) % 2).cast(
                    "int"
                )
            ),
        )
        .withColumns(
            {name: reindex_by_initial_state(name) for name in ("ends", "nests")}
        )
        .withColumn(
            "depth",
            _map_parser_states(
                lambda state: _sum_over_window(col("nests")[state], window)
            ),
        )
        .withColumn("start", _sum_over_window("n_bytes", window))
    )


def _reassemble_records(fragments_df: DataFrame, separator: str) -> DataFrame:
    """Concatenate fragments into records, starting a new record at each fragment where ``opens`` is true."""
    opening_offset = when(col("opens"), col("start"))
    carryover_df = fragments_df.groupBy(*_SPLIT_KEYS).agg(
        F.max(F.max(opening_offset)).over(_preceding_splits_window()).alias("carried")
    )
    record_start = coalesce(
        opening_offset,
        F.max(opening_offset).over(_preceding_rows_window("start")),
        "carried",
    )
    is_within_limit = col("stop") - col("record") <= MAX_RECORD_BYTES
    sorted_texts = sort_array(
        collect_list(when(is_within_limit, struct("start", "text")))
    )["text"]
    return (
        lookup(fragments_df, carryover_df, _SPLIT_KEYS)
        .withColumn("record", record_start)
        .groupBy("path", "name", "size", "record")
        .agg(
            F.min("split").alias("split"),
            F.max("stop").alias("stop"),
            when(bool_and(is_within_limit), array_join(sorted_texts, separator)).alias(
                "text"
            ),
        )
        .withColumnRenamed("record", "start")
    )


def _find_header_or_multiline_blocks(lines_df: DataFrame) -> DataFrame:
    """Return each ``block`` of CSV lines that contains a header or may contain part of a multiline record.

    All other blocks start outside quotes and leave none open, so each of their lines is a complete record.
    """
    text, position = col("text"), col("place")
    closes_quote = text.contains('"') & ~_has_unclosed_quote(concat(lit('"'), text))
    blocks_df = lines_df.groupBy(*_SPLIT_KEYS, "block").agg(
        F.max(when(_has_unclosed_quote(text), position)).alias("opened"),
        F.max(when(closes_quote, position)).alias("closed"),
        bool_or(~ltrim(text).isin("", "\r")).alias("filled"),
    )
    opens_quote = col("opened").isNotNull()
    # Null for a block that leaves the quote state unchanged.
    may_end_inside = when(col("closed") > coalesce("opened", lit(-1)), False).when(
        opens_quote, True
    )
    window = (
        Window.partitionBy("path")
        .orderBy("split", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    may_begin_inside = last(may_end_inside, ignorenulls=True).over(window)
    is_first = count_if("filled").over(window) == 0
    return (
        blocks_df.withColumn("tangled", opens_quote | may_begin_inside | is_first)
        .filter("tangled")
        .select("block")
    )


def _with_header(
    records_df: DataFrame, parse_header: Callable[[Column], Column]
) -> DataFrame:
    """Drop blank CSV records and move each file's first record, ordered by ``start``, into a ``header`` column."""
    unclosed_quote_error = raise_error(concat(lit("A quote is not closed in "), "path"))
    text = coalesce(regexp_replace("text", r"\r\z", ""), unclosed_quote_error)
    non_blank_df = records_df.withColumn("text", text).filter(trim("text") != "")
    with_offset_df = non_blank_df.filter(col("start").isNotNull())
    header_offsets_df = with_offset_df.groupBy("path").agg(
        F.min("start").alias("start")
    )
    headers_df = lookup(with_offset_df, header_offsets_df, ["path", "start"]).select(
        "path", "start", parse_header(col("text"))
    )
    with_header_df = lookup(
        non_blank_df,
        materialize_to_parquet(headers_df.toDF("path", "header_start", "header")),
        ["path"],
    )
    return with_header_df.filter("start IS DISTINCT FROM header_start").drop(
        "header_start"
    )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes of a file that the session assigns to one task."""
    return spark._jconf.filesMaxPartitionBytes()


@dataclass(frozen=True)
class LargeFiles:
    """The files at ``paths`` that are larger than ``above`` bytes.

    ``named`` enables a recursive lookup with that glob filter. ``only`` restricts the files to the given URIs.
    """

    spark: SparkSession
    paths: Sequence[str]
    above: int
    named: str | None = None
    only: Sequence[str] | None = None

    def include(self) -> Column:
        """Return a predicate for rows from these files. Spark prunes other files from the listing without opening them."""
        is_large = col("_metadata.file_size") > self.above
        return (
            is_large
            if self.only is None
            else is_large & col("_metadata.file_path").isin(list(self.only))
        )

    def _pieces(self, separator: str) -> DataFrame:
        """Read the ``text`` between separators, with file metadata and a ``place`` that increases within each split."""
        lookup_options = (
            {"recursiveFileLookup": True, "pathGlobFilter": self.named}
            if self.named
            else {}
        )
        return (
            self.spark.read.text(list(self.paths), lineSep=separator, **lookup_options)
            .filter(self.include())
            .select(
                *(
                    col(f"_metadata.{field}").alias(name)
                    for name, field in _FILE_METADATA_FIELDS.items()
                ),
                monotonically_increasing_id().alias("place"),
                col("value").alias("text"),
            )
        )

    @staticmethod
    def _records(
        fragments_df: DataFrame,
        separator: str,
        extract_structure: Callable[[Column], Column],
    ) -> DataFrame:
        """Build records delimited by the separators that are outside quotes and at a nesting depth of at most one.

        ``extract_structure`` returns a text's unquoted brackets, followed by a quote if one is left open. Each output
        row has the record's ``text`` (null if too long), its file's ``path``, ``name`` and ``size``, its ``split``,
        and its ``start`` and ``stop`` byte offsets.
        """

        def structure_for_state(state: int) -> Column:
            return extract_structure(concat(lit('"' * state), "text", lit(separator)))

        def count_chars(chars: str, state: int) -> Column:
            return length(col("outlines")[state]) - length(
                translate(col("outlines")[state], chars, "")
            )

        fragments_df = (
            fragments_df.withColumns(
                {
                    "n_bytes": octet_length("text") + 1,
                    "outlines": _map_parser_states(structure_for_state),
                }
            )
            .withColumn(
                "ends", _map_parser_states(lambda state: count_chars('"', state))
            )
            .withColumn(
                "nests",
                _map_parser_states(
                    lambda state: count_chars("[{", state) - count_chars("]}", state)
                ),
            )
            .drop("outlines")
        )
        # Materialize to scan only once: split boundaries can change between scans, e.g. when executors are added or removed.
        fragments_df = materialize_to_parquet(
            _propagate_parser_state(fragments_df, _preceding_rows_window("place"))
        )
        splits_df = fragments_df.groupBy(*_SPLIT_KEYS).agg(
            _map_parser_states(lambda state: max_by(col("ends")[state], "place")).alias(
                "ends"
            ),
            _map_parser_states(lambda state: F.sum(col("nests")[state])).alias("nests"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        resolved_state = struct(
            col("begins")[_OUTSIDE].alias("state"),
            col("depth")[_OUTSIDE].alias("depth"),
            "start",
        )
        splits_df = materialize_to_parquet(
            _propagate_parser_state(splits_df, _preceding_splits_window()).select(
                *_SPLIT_KEYS, resolved_state.alias("first")
            )
        )

        state = col("first.state")
        start = col("first.start") + col("start")
        depth = col("first.depth") + col("depth")[state]
        resolved_df = lookup(fragments_df, splits_df, _SPLIT_KEYS).select(
            *_FILE_METADATA_FIELDS,
            start.alias("start"),
            (start + col("n_bytes") - 1).alias("stop"),
            "text",
            ((col("begins")[state] == _OUTSIDE) & (depth <= 1)).alias("opens"),
            (
                (col("ends")[state] == _OUTSIDE) & (depth + col("nests")[state] <= 1)
            ).alias("closes"),
        )
        is_complete = col("opens") & col("closes")
        return (
            resolved_df.filter(is_complete)
            .drop("opens", "closes")
            .unionByName(
                _reassemble_records(resolved_df.filter(~is_complete), separator)
            )
        )

    def multiline_csv(self) -> "LargeFiles":
        """Return a copy restricted to files that cannot be read line by line. Scans once and collects only their URIs.

        A file starts outside quotes, so if no line leaves a quote open, each line is a record regardless of splits.
        """
        irregular_lines_df = self._pieces("\n").filter(
            _has_unclosed_quote(col("text")) | _is_misparsed_line(col("text"))
        )
        return replace(
            self,
            only=[
                row.path
                for row in irregular_lines_df.select("path").distinct().collect()
            ],
        )

    def csv_records(self) -> DataFrame:
        """Return the ``text`` of every non-blank data record, with its file's first record as ``header``."""
        return _with_header(
            self._records(self._pieces("\n"), "\n", _extract_csv_structure),
            lambda header: header,
        )

    def unordered_csv_records(
        self, parse_header: Callable[[Column], Column]
    ) -> DataFrame:
        """Return the ``path``, ``text`` and ``header`` of ``csv_records``, applying ``parse_header`` once per file."""
        lines_df = materialize_to_parquet(self._pieces("\n")).withColumn(
            "block", expr(f"place DIV {BLOCK_LINES}")
        )
        flagged_blocks_df = materialize_to_parquet(
            _find_header_or_multiline_blocks(lines_df)
        )
        reassembled_df = self._records(
            lookup(lines_df, flagged_blocks_df, ["block"], "left_semi").drop("block"),
            "\n",
            _extract_csv_structure,
        )
        single_line_df = lookup(
            lines_df, flagged_blocks_df, ["block"], "left_anti"
        ).select("path", "text")
        records_df = reassembled_df.unionByName(
            single_line_df, allowMissingColumns=True
        )
        return _with_header(records_df, parse_header).select("path", "text", "header")

    def json_parts(self) -> DataFrame:
        """Split each file's JSON array into small arrays, each with its ``text`` and ``n_elements``.

        ``n_elements`` is null for a malformed part. A file is a complete array if and only if none of its parts is
        malformed and one of them has ``is_last`` set.
        """
        text = col("text")
        is_last = col("stop") == col("size")
        continuation = when(
            text.rlike(_JSON_CONTINUATION_PATTERN),
            regexp_replace(text, _JSON_CONTINUATION_PATTERN, "["),
        )
        array_text = concat(
            when(col("start") == 0, text).otherwise(continuation),
            when(is_last, "").otherwise("}]"),
        )
        parts_df = self._records(
            self._pieces("}"), "}", _extract_json_structure
        ).withColumns({"text": array_text, "is_last": is_last})
        return parts_df.withColumn(
            "n_elements", array_size(parse_json(text, "array<string>"))
        )


def with_prefix_sum(
    records_df: DataFrame, value_col: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding records in the same file. Records are windowed per split."""
    split_sums_df = records_df.groupBy(*_SPLIT_KEYS).agg(
        _sum_over_window(F.sum(value_col), _preceding_splits_window()).alias(output_col)
    )
    return lookup(records_df, split_sums_df, _SPLIT_KEYS).withColumn(
        output_col,
        col(output_col) + _sum_over_window(value_col, _preceding_rows_window("start")),
    )
