"""Synthetic labelled samples for the secret scanner, for use when no labelled data is available.

Keys are inherently random, so positive samples can be generated. Negative samples are words from
the corpus, and identifiers built from those words or from common programming terms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrays import let
from quayside.llm.batches import sanitize_text
from quayside.operators.frames import with_columns_once

N_SAMPLE_TEXTS = 1000
N_SYNTHETIC_STRINGS = 40_000

# Common key alphabets: hexadecimal, Base32, Base36, Base62 and Base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Words commonly used in source code identifiers.
IDENTIFIER_WORDS = """
    abstract access account add address application array async attribute backup balance buffer
    byte cache callback channel check class client column command config connection context count
    create current data database date default delete description document download element error
    event exception export factory field file filter format function get group handler header http
    image index input instance item json key layout length library list load local lock manager map
    max message method model module name network node null number object option output package page
    parser path policy process project property query queue read request response result row schema
    search server service session set size source state status stream string system table test text
    thread time type update url user util value version view widget window worker write xml zone
""".split()

_KEY_LENGTH = 32
_WORDS_PER_IDENTIFIER = 3


def generate_labelled_samples(
    docs: DataFrame,
    n_sample_texts: int = N_SAMPLE_TEXTS,
    n_synthetic: int = N_SYNTHETIC_STRINGS,
) -> DataFrame:
    """Generate deterministic samples with ``text`` and ``is_secret`` columns.

    The output has ``n_synthetic`` keys, the same number of identifiers built from
    ``IDENTIFIER_WORDS``, and identifiers covering all distinct ASCII words in each of about
    ``n_sample_texts`` texts, sampled by hash.
    """
    spark = docs.sparkSession
    stride = max(1, -(-docs.count() // n_sample_texts))
    sampled_df = (
        docs.select(sanitize_text()).filter(F.xxhash64("text") % stride == 0).distinct()
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{2,}\b"), 0)
    )
    corpus_parts_df = with_columns_once(sampled_df, words=words).select(
        F.explode(_group_words(F.col("words")))
    )
    ids_df = spark.range(n_synthetic, numPartitions=1)
    identifier_words = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    synthetic_parts_df = ids_df.select(
        _sample_elements(identifier_words, _WORDS_PER_IDENTIFIER)
    )
    identifiers_df = (
        corpus_parts_df.union(synthetic_parts_df)
        .toDF("parts")
        .select(_build_identifier(F.col("parts")), F.lit(False))
    )

    alphabet = F.split(F.lit(list(KEY_ALPHABETS))[F.col("id") % len(KEY_ALPHABETS)], "")
    key = F.array_join(_sample_elements(alphabet, _KEY_LENGTH), "")
    return identifiers_df.union(ids_df.select(key, F.lit(True))).toDF(
        "text", "is_secret"
    )


def _group_words(words: Column) -> Column:
    def get_group(start: Column) -> Column:
        parts = (
            F.get(words, start + offset) for offset in range(_WORDS_PER_IDENTIFIER)
        )
        return F.array_compact(F.array(*parts))

    return F.transform(
        F.sequence(F.lit(0), F.size(words), F.lit(_WORDS_PER_IDENTIFIER)), get_group
    )


def _sample_elements(choices: Column, count: int) -> Column:
    """Sample ``count`` array elements with replacement, using hashes of the row's ``id``."""

    def sample(population: Column) -> Column:
        indices = F.sequence(F.lit(1), F.lit(count))
        return F.transform(
            indices,
            lambda i: population[F.pmod(F.xxhash64("id", i), F.size(population))],
        )

    return let(choices, sample)


def _build_identifier(parts: Column) -> Column:
    """Join words in a common identifier or path style, selected by their hash."""
    hash_value = F.pmod(F.xxhash64(parts), F.lit(1 << 30))
    pascal_case = F.array_join(F.transform(parts, F.initcap), "")
    styles = [
        *(F.array_join(parts, separator) for separator in ("", "_", "-", "/")),
        F.upper(F.array_join(parts, "_")),
        F.upper(F.array_join(parts, "")),
        pascal_case,
        F.overlay(pascal_case, F.lower(F.substring(pascal_case, 1, 1)), 1),
        F.concat(pascal_case, (hash_value % 64).cast("string")),
        F.concat_ws(
            "/", F.transform(parts, F.initcap), F.format_string("v%d", hash_value % 9)
        ),
        F.concat_ws(
            "-",
            parts,
            F.format_string("%d-%02d", 1990 + hash_value % 40, 1 + hash_value % 12),
        ),
    ]
    return F.elt((hash_value % len(styles) + 1).cast("int"), *styles)
