"""Replace PII with format-preserving pseudonyms.

A card number becomes another valid card number, and a date another date. The mapping is a keyed
permutation, so it is consistent across documents and runs, has no collisions, and needs no lookup
table or shuffle. Anyone with the secret can reverse it.

Keys derived from the secret appear as literals in the query plan. If plans are logged, redact the
keys by setting ``spark.sql.redaction.string.regex`` to ``[0-9a-f]{64}``.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.corpus import read_table
from martlet.llm.expressions import all_matches, let, join_sorted_distinct
from martlet.llm.feistel import Feistel
from martlet.llm.pii_formats import PII_FORMATS, PiiFormat

SECRET_SETTING = "spark.martlet.pseudonyms.secret"
_INSECURE_DEFAULT_SECRET = "for trial runs only"

# A match must not be part of a longer word or dotted number, though a time may follow a date.
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the kind of each, in order, in ``pii_kinds``.

    Matches that fail validation, such as a card number with a wrong check digit or February 30, are
    left unchanged. Each row is processed independently and in full, so duplicate rows are
    preserved. Null and empty texts are unchanged. All other columns pass through, including nulls,
    but an existing ``pii_kinds`` column is overwritten.
    """
    return _replace_pii(docs, secret, formats, inverse=False)


def restore(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and formats."""
    return _replace_pii(docs, secret, formats, inverse=True)


def _replace_pii(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    pattern = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}"

    def build_replacement(value: Column) -> Column:
        def replace_if_matches(fmt: PiiFormat) -> Column:
            new_value = fmt.replace(value, Feistel(secret, fmt.kind, inverse)).alias(
                "new"
            )
            replacement = F.struct(
                F.lit(fmt.kind).alias("kind"), value.alias("old"), new_value
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), replacement)

        return F.coalesce(*map(replace_if_matches, formats))

    def apply_replacements(matches: Column) -> Column:
        segments = F.zip_with(
            F.split("text", pattern),
            matches,
            lambda prefix, match: F.concat_ws(
                "", prefix, F.coalesce(match["new"], match["old"])
            ),
        )
        text = F.when(F.size(matches) > 0, F.array_join(segments, "")).otherwise(
            F.col("text")
        )
        kinds = F.filter(matches, lambda match: match["new"].isNotNull())["kind"]
        return F.struct(
            text.alias("text"), F.coalesce(kinds, F.array()).alias("pii_kinds")
        )

    result_col = f"result_{uuid4().hex}"
    return (
        docs.withColumn(
            result_col,
            let(
                F.transform(all_matches("text", pattern), build_replacement),
                apply_replacements,
            ),
        )
        .withColumns({name: F.col(result_col)[name] for name in ("text", "pii_kinds")})
        .drop(result_col)
    )


def query_pii_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text, pseudonym count and PII kinds.

    The secret is read from the session config key ``SECRET_SETTING``. If it is unset, an insecure
    default is used and anyone can reverse the result.
    """
    secret = spark.conf.get(SECRET_SETTING, _INSECURE_DEFAULT_SECRET)
    return pseudonymize(read_table(spark, folder), secret).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("bigint").alias("n_pseudonyms"),
        join_sorted_distinct(F.col("pii_kinds")).alias("kinds"),
    )
