"""Parallel record splitting for CSV files with line breaks inside quoted fields.

A task that starts in the middle of a file cannot know whether it is inside a quoted field, so each
split is evaluated for both initial quote states and aggregated to one summary row. Chaining a
file's summaries resolves the actual state of every split and detects malformed quoting.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martlet.functions.csv_text import is_blank, has_valid_quoting, strip_trailing_cr
from martlet.storage.scratch import materialize

_SPLIT_KEY = ["file_path", "file_block_start"]
_QUOTE_STATES = {"outside": False, "inside": True}


def summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute ``begins_inside`` (quotes), ``is_broken`` and ``records_before`` for each split.

    ``lines`` must have the columns ``line``, ``file_path``, ``file_block_start`` and a
    monotonically increasing ``counter``.
    """
    aggregations = []
    for state, starts_inside in _QUOTE_STATES.items():
        in_quotes = _starts_inside_quotes(F.lit(starts_inside))
        ends_inside = _outcome_for_quote_state("ends_inside", in_quotes)
        aggregations += [
            F.max_by(ends_inside, "counter").alias(f"ends_inside_if_{state}"),
            F.bool_or(ends_inside.isNull()).alias(f"breaks_if_{state}"),
            F.count_if(_is_record_start(in_quotes)).alias(f"records_if_{state}"),
        ]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    splits = _with_prior_transitions(
        _with_quote_transitions(lines).groupBy(_SPLIT_KEY).agg(*aggregations),
        file_window,
    )

    in_quotes = _starts_inside_quotes(F.lit(False))
    has_unclosed_quote = F.lead("file_path").over(
        file_window
    ).isNull() & _outcome_for_quote_state("ends_inside", in_quotes)
    record_count = _outcome_for_quote_state("records", in_quotes)
    return materialize(
        splits.select(
            *_SPLIT_KEY,
            in_quotes.alias("begins_inside"),
            (_outcome_for_quote_state("breaks", in_quotes) | has_unclosed_quote).alias(
                "is_broken"
            ),
            (F.sum(record_count).over(file_window) - record_count).alias(
                "records_before"
            ),
        )
    )


def assemble_records(
    lines: DataFrame, splits: DataFrame, line_separator: str
) -> DataFrame:
    """Return each non-header ``record`` of well-formed files, with its first line's position."""
    in_quotes = _starts_inside_quotes(F.col("begins_inside"))
    record_no = F.col("records_before") + F.count_if(_is_record_start(in_quotes)).over(
        _split_window()
    )
    numbered_lines = (
        _with_quote_transitions(lines)
        .join(splits, _SPLIT_KEY)
        .withColumn("record_no", record_no)
        .withColumn(
            "is_part", in_quotes | _outcome_for_quote_state("ends_inside", in_quotes)
        )
        .filter("record_no > 1")
    )
    position_cols = ["file_block_start", "counter"]
    file_cols = ["file_path", "file_modification_time"]
    single_line_records = numbered_lines.filter("NOT is_part AND NOT is_blank").select(
        *file_cols, *position_cols, "line"
    )
    multiline_records = (
        numbered_lines.filter("is_part")
        .groupBy(*file_cols, "record_no")
        .agg(
            F.sort_array(F.collect_list(F.struct(*position_cols, "line"))).alias(
                "parts"
            )
        )
        .select(
            *file_cols,
            *(F.col("parts")[0][name] for name in position_cols),
            F.array_join("parts.line", line_separator),
        )
    )
    record = strip_trailing_cr(F.col("line")).alias("record")
    return single_line_records.union(multiline_records).select(
        *file_cols, *position_cols, record
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy(_SPLIT_KEY).orderBy("counter")


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add whether each line ends inside quotes for both initial states; null if it is malformed."""
    line = F.col("line")

    def ends_inside_quotes(starts_inside: bool) -> Column:
        text = F.concat(F.lit('"' if starts_inside else ""), line, F.lit("\n"))
        return (
            F.when(~line.contains('"'), starts_inside)
            .when(has_valid_quoting(text), False)
            .when(has_valid_quoting(F.concat(text, F.lit('"'))), True)
        )

    transitions = {
        f"ends_inside_if_{state}": ends_inside_quotes(in_quotes)
        for state, in_quotes in _QUOTE_STATES.items()
    }
    return _with_prior_transitions(
        lines.withColumns({**transitions, "is_blank": is_blank(line)}), _split_window()
    )


def _with_prior_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the columns that summarize the preceding lines or splits for ``_starts_inside_quotes``.

    A transition preserves the quote state, flips it, or resets it to a fixed value. A transition
    that is valid for only one initial state is also a reset, as the other state rejects the file.
    """
    if_outside = F.coalesce(
        "ends_inside_if_outside", "ends_inside_if_inside", F.lit(False)
    )
    if_inside = F.coalesce("ends_inside_if_inside", if_outside)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    reset_state = F.when(if_outside == if_inside, if_outside != F.col("is_flipped"))
    return transitions.withColumn(
        "is_flipped",
        F.count_if(if_outside & ~if_inside).over(preceding_window) % 2 == 1,
    ).withColumn(
        "settled", F.last(reset_state, ignorenulls=True).over(preceding_window)
    )


def _starts_inside_quotes(initial_state: Column) -> Column:
    """Return whether a line or split starts inside quotes, given whether the first one does."""
    return F.coalesce("settled", initial_state) != F.col("is_flipped")


def _outcome_for_quote_state(outcome: str, in_quotes: Column) -> Column:
    return F.when(in_quotes, F.col(f"{outcome}_if_inside")).otherwise(
        F.col(f"{outcome}_if_outside")
    )


def _is_record_start(in_quotes: Column) -> Column:
    return ~in_quotes & ~F.col("is_blank")
