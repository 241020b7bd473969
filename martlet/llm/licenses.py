"""Detect license titles and notices in documents by diagonal voting.

Each word n-gram in a document is joined to its positions in the templates. Each match votes for a
*diagonal*: the document position minus the template position. An exact copy puts all its votes on
one diagonal. Insertions and deletions shift later votes, so nearby diagonals are merged into bands.
Bands with enough votes become candidate spans, which are verified by word-level edit distance.
"""

import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.corpus import DOC_KEY, keyed, read_table, staged, with_text
from martlet.llm.expressions import (
    MAX_REFERENCE_WORDS,
    NORMALIZED_WORD_PATTERN,
    let,
    join_sorted_distinct,
    normalized_words,
    word_edit_distance,
)
from martlet.llm.license_templates import MAIN_TITLES, TEMPLATES, Template
from martlet.operators.frames import from_records
from martlet.operators.joins import lookup_join

# Shorter templates are titles, where a single word can distinguish one license from another.
MIN_WORDS_FOR_EDITS = 12
# The templates are broadcast, so their total size is capped.
MAX_WORDS_OF_ALL_TEMPLATES = 1_000_000


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``n_words`` and license ``spans`` for each row of ``docs``.

    A span covers words ``start`` to ``end`` (exclusive) and has a ``template`` and ``label``. Its
    ``similarity`` is one minus the word edits per template word. Titles must match exactly. When
    notices compete for the same words, the most similar is kept; ties keep both.

    Null and empty texts have no words and no spans. Texts are never truncated. Duplicate rows and
    null ids get a result like any other row, and extra columns are ignored.
    """
    template_records = _prepare_templates(templates, ngram_size, min_similarity)
    templates_df = from_records(
        docs.sparkSession,
        template_records,
        "template string, label string, wording array<string>, gram_words int, max_edits int",
    )
    tokenized_docs = keyed(docs).select(
        DOC_KEY, "doc_id", normalized_words("text").alias("words")
    )
    ngram_sizes = sorted({template["gram_words"] for template in template_records})
    candidates = _find_candidate_spans(
        _count_diagonal_votes(tokenized_docs, templates_df, ngram_sizes), templates_df
    )
    spans = with_text(staged(candidates), docs).select(
        DOC_KEY,
        let(
            let(normalized_words("text"), _verify_candidates), _drop_dominated_spans
        ).alias("spans"),
    )
    word_counts = tokenized_docs.select(
        DOC_KEY, "doc_id", F.size("words").cast("bigint").alias("n_words")
    )
    return lookup_join(word_counts, spans, [DOC_KEY]).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _prepare_templates(
    templates: Sequence[Template], ngram_size: int, min_similarity: float
) -> list[dict]:
    max_edit_ratio = 1 - Fraction(str(min_similarity))
    records = []
    for name, label, text in templates:
        words = re.findall(NORMALIZED_WORD_PATTERN, text.encode().lower().decode())
        if not 0 < len(words) <= MAX_REFERENCE_WORDS:
            raise ValueError(
                f"template {name} must have 1 to {MAX_REFERENCE_WORDS} words"
            )
        max_edits = (
            int(len(words) * max_edit_ratio) if len(words) >= MIN_WORDS_FOR_EDITS else 0
        )
        records.append(
            {
                "template": name,
                "label": label,
                "wording": words,
                "gram_words": min(ngram_size, len(words)),
                "max_edits": max_edits,
            }
        )
    if len({template.name for template in templates}) < len(templates):
        raise ValueError("templates must have different names")
    if (
        not 0
        < sum(len(template["wording"]) for template in records)
        <= MAX_WORDS_OF_ALL_TEMPLATES
    ):
        raise ValueError(
            f"the templates must have 1 to {MAX_WORDS_OF_ALL_TEMPLATES} words in all"
        )
    return records


def _explode_ngrams(df: DataFrame, words: str, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one n-gram hash (``gram``) per ``size`` and position (``place``)."""
    shifted = (
        F.slice(words, shift + 1, F.size(words)).alias(f"w{shift}")
        for shift in range(ngram_sizes[-1])
    )
    exploded = df.select(
        "*", F.posexplode(F.arrays_zip(*shifted)).alias("place", "ahead")
    )

    def hash_ngram(size: int) -> Column:
        tokens = (F.col("ahead")[f"w{shift}"] for shift in range(size))
        return F.struct(
            F.lit(size).alias("size"), F.xxhash64(F.lit(size), *tokens).alias("gram")
        )

    return (
        exploded.drop(words)
        .select("*", F.inline(F.array(*map(hash_ngram, ngram_sizes))))
        .drop("ahead")
    )


def _count_diagonal_votes(
    tokenized_docs: DataFrame, templates_df: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Count ``votes`` per diagonal, with the ``first`` and ``last`` matching template positions."""
    # Exclude n-grams that repeat within a template, as they would also vote far from the true
    # diagonal. Each edit invalidates at most ``gram_words`` of the remaining n-grams.
    n_unique_ngrams = F.count("*").over(Window.partitionBy("template"))
    template_ngrams = (
        _explode_ngrams(
            templates_df.withColumn("length", F.size("wording")), "wording", ngram_sizes
        )
        .filter("size = gram_words AND place + size <= length")
        .withColumn("copies", F.count("*").over(Window.partitionBy("template", "gram")))
        .filter("copies = 1")
        .withColumn(
            "min_votes", n_unique_ngrams - F.col("gram_words") * F.col("max_edits")
        )
        .select(
            "gram", "template", "max_edits", "min_votes", F.col("place").alias("origin")
        )
    )
    diagonal = (F.col("place") - F.col("origin")).alias("diagonal")
    return (
        _explode_ngrams(tokenized_docs, "words", ngram_sizes)
        .join(F.broadcast(template_ngrams), "gram")
        .groupBy(DOC_KEY, "template", "max_edits", "min_votes", diagonal)
        .agg(
            F.count("*").alias("votes"),
            F.min("origin").alias("first"),
            F.max("origin").alias("last"),
        )
    )


def _find_candidate_spans(diagonals: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and collect each document's spans with enough votes."""
    window = Window.partitionBy(DOC_KEY, "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_edits"
    )
    bands = (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(DOC_KEY, "template", "min_votes", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.expr("min((first, -votes, diagonal)).diagonal").alias("opening"),
            F.expr("max((last, votes, diagonal)).diagonal").alias("closing"),
        )
        .filter("votes >= min_votes")
    )
    candidate = F.struct(
        F.greatest("opening", F.lit(0)).alias("start"),
        (F.col("closing") + F.size("wording")).alias("end"),
        *("template", "label", "wording", "max_edits"),
    )
    return (
        bands.join(F.broadcast(templates_df), "template")
        .groupBy(DOC_KEY)
        .agg(F.collect_list(candidate).alias("candidates"))
    )


def _verify_candidates(words: Column) -> Column:
    """Return the candidates within ``max_edits`` of their template, sorted by position."""

    def verify_candidate(candidate: Column) -> Column:
        start = candidate["start"]
        end = F.least(candidate["end"], F.size(words))
        span_words = F.slice(words, start + 1, F.greatest(end - start, F.lit(0)))

        def span_or_null(edits: Column) -> Column:
            similarity = (1 - edits / F.size(candidate["wording"])).alias("similarity")
            template_fields = (
                candidate[name].alias(name) for name in ("template", "label")
            )
            span = F.struct(
                start.alias("start"), end.alias("end"), *template_fields, similarity
            )
            return F.when(edits <= candidate["max_edits"], span)

        return let(word_edit_distance(span_words, candidate["wording"]), span_or_null)

    return F.sort_array(
        F.filter(
            F.transform("candidates", verify_candidate), lambda span: span.isNotNull()
        )
    )


def _drop_dominated_spans(spans: Column) -> Column:
    def dominates(other: Column, span: Column) -> Column:
        overlap = F.least(span["end"], other["end"]) - F.greatest(
            span["start"], other["start"]
        )
        covers_most = 2 * overlap > span["end"] - span["start"]
        return covers_most & (other["similarity"] > span["similarity"])

    def should_keep(span: Column) -> Column:
        return (span["similarity"] == 1) | ~F.exists(
            spans, lambda other: dominates(other, span)
        )

    return F.filter(spans, should_keep)


def query_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and a summary of its ``MAIN_TITLES`` matches."""
    spans = F.col("spans")
    main_title_spans = F.col("named")
    return (
        detect_licenses(read_table(spark, data_dir))
        .withColumn(
            "named", F.filter(spans, lambda span: span["template"].isin(*MAIN_TITLES))
        )
        .select(
            "doc_id",
            "n_words",
            F.size(main_title_spans).cast("bigint").alias("n_base"),
            F.array_min(main_title_spans["start"]).cast("bigint").alias("first_word"),
            F.array_max(main_title_spans["start"]).cast("bigint").alias("last_word"),
            join_sorted_distinct(main_title_spans["label"]).alias("base_labels"),
            join_sorted_distinct(spans["label"]).alias("labels"),
            F.coalesce(F.array_max(spans["similarity"]), F.lit(0.0)).alias("score"),
        )
    )
