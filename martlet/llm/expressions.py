"""Column expressions for text and word arrays."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName

# Raw words split on ASCII whitespace; normalized words on any ASCII character except a-z and 0-9.
RAW_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MAX_REFERENCE_WORDS = 50_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def all_matches(text: ColumnOrName, pattern: str) -> Column:
    """Extract all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def normalized_words(text: ColumnOrName) -> Column:
    """Split text into words, dropping ASCII punctuation and lowercasing A-Z."""
    return all_matches(
        F.translate(text, ascii_uppercase, ascii_lowercase), NORMALIZED_WORD_PATTERN
    )


def word_edit_distance(words: Column, reference: Column) -> Column:
    """Return word-level edit distance, or null if ``reference`` exceeds ``MAX_REFERENCE_WORDS``.

    Each word is encoded as a single character based on its first position in ``reference``.
    """

    def encode_word(word: Column) -> Column:
        return F.decode(
            F.unhex(F.hex(F.array_position(reference, word) + 0x1000)), "UTF-16BE"
        )

    left, right = (
        F.array_join(F.transform(array, encode_word), "")
        for array in (words, reference)
    )
    return F.when(F.size(reference) <= MAX_REFERENCE_WORDS, F.levenshtein(left, right))


def covered_length(spans: Column) -> Column:
    """Count the positions covered by the union of the half-open ``[start, end)`` spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added_length = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["covered"] + added_length).alias("covered"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("bigint")
    initial = F.struct(zero.alias("covered"), zero.alias("reach"))
    return F.aggregate(F.sort_array(spans), initial, merge_span)["covered"]


def join_sorted_distinct(values: Column) -> Column:
    """Deduplicate and sort an array of strings, then join it with commas."""
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
