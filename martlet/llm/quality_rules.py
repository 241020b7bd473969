"""Quality rules with adaptive thresholds per language and source.

A fixed threshold that suits English prose rejects German for its long words and source code for its
symbols. Instead, each signal is summarised in a KLL quantile sketch per language and source, and a
document is rejected if it falls far outside its group's interquartile range (IQR). Sketches are
mergeable, so small groups can fall back to their language's thresholds, and sketches from earlier
crawls can be included.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.corpus import DOC_KEY, keyed, read_table, staged, drop_rejected
from martlet.llm.expressions import RAW_WORD_PATTERN, all_matches, covered_length, let
from martlet.operators.joins import lookup_join

GROUP_COLUMNS = ("lang", "source")
REPEAT_WINDOW = 5
# A sketch is exact up to this many documents. Beyond that, rank error is within about 0.04%.
SKETCH_SIZE = 8_192
# Sketches are randomised. Quantising signals to this many steps per ``min_spread`` nearly always
# makes the thresholds reproducible across runs.
_STEPS_PER_SPREAD = 20
# Salt each group so that this many tasks merge its partial sketches before the final merge.
_NUM_SALT_BUCKETS = 64


class Signal(NamedTuple):
    """A quality signal, defined as the ratio of two per-document counts.

    ``min_spread`` is a lower bound on its IQR. Without it, a group in which most documents have no
    symbols would reject every document that has one.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    has_lower_limit: bool = False

    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, has_lower_limit=True),
    Signal("symbols", "n_symbols", "word_chars", 0.01),
    Signal("non_letters", "n_non_letters", "word_chars", 0.06),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("duplicate_lines", "dup_line_chars", "line_chars", 0.1),
    Signal("repeats", "n_repeat_words", "n_words", 0.07),
)


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's key, id, language and source, plus the counts used by the signals.

    Words are delimited by ASCII whitespace. Lines without words are not counted.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(RAW_WORD_PATTERN))
    tokenized = (
        keyed(docs, *GROUP_COLUMNS)
        .withColumns({"words": all_matches("text", RAW_WORD_PATTERN), "lines": lines})
        .withColumn("distinct_lines", F.array_distinct("lines"))
    )

    def count_chars(array_col: str) -> Column:
        return F.length(F.array_join(array_col, ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": count_chars("words"),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_dup_lines": F.size("lines") - F.size("distinct_lines"),
        "line_chars": count_chars("lines"),
        "dup_line_chars": count_chars("lines") - count_chars("distinct_lines"),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return tokenized.select(
        DOC_KEY,
        "doc_id",
        *GROUP_COLUMNS,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def attach_span(ngram: Column, start: Column) -> Column:
        span = F.struct(start.alias("start"), (start + REPEAT_WINDOW).alias("end"))
        return F.struct(ngram.alias("content"), span.alias("span"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["content"] for offset in (-1, 1)
            )
            return (ngram["content"] == before) | (ngram["content"] == after)

        return covered_length(F.filter(sorted_ngrams, is_duplicate)["span"])

    def count_if_repeated(ngrams: Column) -> Column:
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(F.sort_array(F.transform(ngrams, attach_span)), count_covered_words),
        )

    last_start = F.size(words) - REPEAT_WINDOW
    ngrams = F.transform(F.sequence(F.lit(0), last_start), build_ngram)
    return F.coalesce(F.when(last_start > 0, let(ngrams, count_if_repeated)), F.lit(0))


def sketch_signals(text_stats: DataFrame) -> DataFrame:
    """Sketch each signal per language and source, and count documents with words as ``n_docs``."""

    def build_sketch(signal: Signal) -> Column:
        step = signal.min_spread / _STEPS_PER_SPREAD
        rounded = F.rint(signal.value() / step) * step
        return F.kll_sketch_agg_double(rounded, SKETCH_SIZE).alias(signal.name)

    salted = text_stats.withColumn(
        "salt", F.spark_partition_id() % _NUM_SALT_BUCKETS
    ).groupBy(*GROUP_COLUMNS, "salt")
    n_docs = F.count_if(F.col("n_words") > 0).alias("n_docs")
    return merge_sketches(
        salted.agg(n_docs, *map(build_sketch, SIGNALS)), *GROUP_COLUMNS
    )


def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge the sketches into one row per distinct value of ``group_cols``."""
    merged = (
        F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name, *_ in SIGNALS
    )
    return sketches.groupBy(*group_cols).agg(F.sum("n_docs").alias("n_docs"), *merged)


def compute_adaptive_thresholds(
    sketches: DataFrame, fence: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Compute ``limits`` per language and source: a ``low`` and ``high`` bound for each signal.

    The bounds are Tukey fences, ``fence`` * IQR beyond the quartiles. A group with fewer than
    ``min_docs`` documents falls back to its language's quartiles, and a language that small falls
    back to those of the corpus. ``sketches`` may have several rows per group and is read three times.
    """

    def compute_bounds(signal: Signal) -> Column:
        q1, q3 = (
            F.kll_sketch_get_quantile_double(signal.name, F.lit(rank))
            for rank in (0.25, 0.75)
        )
        margin = fence * F.greatest(q3 - q1, F.lit(signal.min_spread))
        low = q1 - margin if signal.has_lower_limit else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    def build_limits(required_docs: int) -> Column:
        return F.when(
            F.col("n_docs") >= max(required_docs, 1),
            F.struct(*map(compute_bounds, SIGNALS)),
        )

    language = F.struct("lang").alias("language")
    group_limits = merge_sketches(sketches, *GROUP_COLUMNS).select(
        *GROUP_COLUMNS, language, build_limits(min_docs).alias("own")
    )
    lang_limits = merge_sketches(sketches, "lang").select(
        language, build_limits(min_docs).alias("wider")
    )
    corpus_limits = merge_sketches(sketches).select(build_limits(1)).scalar()
    return lookup_join(group_limits, lang_limits, ["language"]).select(
        *GROUP_COLUMNS, F.coalesce("own", "wider", corpus_limits).alias("limits")
    )


def apply_quality_rules(
    docs: DataFrame,
    limits: DataFrame | None = None,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return each row's counts from ``compute_text_stats`` along with its quality flags.

    ``base_failed`` marks a text that is too short or too repetitive regardless of its group.
    ``outliers`` lists the signals outside their ``limits``, which are computed from ``docs`` by
    default; a group without limits has no outliers. A row is ``kept`` if it passes both checks.
    Limits are inclusive.

    A null language or source forms its own group. Null and empty texts have no words, and long
    texts are not truncated. Duplicate rows and null ids are counted and evaluated like any other
    row. Extra columns are ignored.
    """
    text_stats = staged(compute_text_stats(docs))
    if limits is None:
        limits = staged(compute_adaptive_thresholds(staged(sketch_signals(text_stats))))

    def flag_outlier(signal: Signal) -> Column:
        bounds = F.col("limits")[signal.name]
        return F.when(
            ~signal.value().between(bounds["low"], bounds["high"]), signal.name
        )

    group_key = F.struct(*GROUP_COLUMNS).alias("group")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    return (
        lookup_join(
            text_stats.select("*", group_key),
            limits.select(group_key, "limits"),
            ["group"],
        )
        .withColumn("base_failed", (n_words < min_words) | is_repetitive)
        .withColumn("outliers", F.concat_ws(",", *map(flag_outlier, SIGNALS)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("outliers") == ""))
        .drop("group", "limits")
    )


def drop_low_quality(docs: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with all their original columns."""
    return drop_rejected(docs, apply_quality_rules(docs, limits).filter(~F.col("kept")))


def query_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and the outlier signals for its group."""
    return apply_quality_rules(read_table(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "outliers"),
    )
