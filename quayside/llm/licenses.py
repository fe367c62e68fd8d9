"""Licence detection from each file's own notices or licence files in its ancestor directories.

Passages containing licence keywords are matched to templates by cosine similarity of sparse TF-IDF
vectors over unigrams and bigrams. IDF is computed from the templates, so scores don't depend on
corpus size. A file without its own licence inherits from the nearest ancestor directory that has
a licence file. Only built-in Spark expressions and joins are used.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.arrays import let
from quayside.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from quayside.operators.lookup import LookupTable
from quayside.workspace import materialize_table

MIN_COSINE = 0.6

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORD_PATTERN = (
    "licen[sc]|copyright|rights reserved|public domain|permission|redistribut|cc.by"
)
_COMMENT_LINE_PATTERN = r"[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?"
# Consecutive comment lines form one header passage. Every other line is a separate passage.
_PASSAGE_PATTERN = rf"(?:{_COMMENT_LINE_PATTERN})++|[^\n]++"
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_YEAR_PATTERN = r"\b(19|20)[0-9][0-9]\b"


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the licence for each row of ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``declared_in`` (the declaring file's
    path) and ``origin``: ``own``, ``inherited``, or ``none`` with null licence columns.

    The full text is searched. Within a file or directory, a licence grant takes precedence over
    "all rights reserved", followed by highest cosine, with ties broken by licence and path. A file
    with null or empty text can only inherit, and a null path is excluded from inheritance in both
    directions. Paths are slash-separated and compared exactly. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    passages = _extract_passages(F.col("text"), is_license_file).alias("passages")
    notices_df = materialize_table(files_df.select("doc_id", "path", passages))
    # Many files share the same notices, so deduplicate by digest and score each set once.
    notices_df = notices_df.withColumn(
        "digest", F.unhex(F.sha2(F.to_json("passages"), 256))
    )
    with_notice_df = notices_df.filter("size(passages) > 0")
    no_notice_df = notices_df.filter("size(passages) = 0")
    vectors = _build_template_vectors(files_df.sparkSession, templates)
    matches_df = _find_best_matches(
        with_notice_df.select("digest", "passages").distinct(), vectors, min_cosine
    )
    declared_df = LookupTable(matches_df, ["digest"]).attach(
        with_notice_df.drop("passages"), "path", "left"
    )

    directory = F.regexp_extract("path", "(?s)^.*/", 0).alias("directory")
    dir_licenses = declared_df.filter(
        is_license_file & F.col("license").isNotNull()
    ).groupBy(directory)
    dir_licenses = dir_licenses.agg(
        _best_match_agg(F.col("path").alias("declared_in")).alias("bequest")
    )
    inherited_df = _resolve_inherited_licenses(
        notices_df.select(directory).distinct(), dir_licenses
    )

    result_df = declared_df.unionByName(
        no_notice_df.select("doc_id", "path"), allowMissingColumns=True
    )
    result_df = LookupTable(inherited_df, ["directory"]).attach(
        result_df.select("*", directory), "doc_id", "left"
    )
    has_own_license = F.col("license").isNotNull()
    own_license = F.struct("license", "cosine", F.col("path").alias("declared_in"))
    origin = (
        F.when(has_own_license, "own")
        .when(F.isnotnull("bequest"), "inherited")
        .otherwise("none")
    )
    resolved_license = (
        F.when(has_own_license, own_license).otherwise(F.col("bequest")).alias("found")
    )
    return result_df.select(
        "doc_id", "path", resolved_license, origin.alias("origin")
    ).select("doc_id", "path", "found.*", "origin")


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract the lower-cased headers, lines and sentences that contain a licence keyword.

    For licence files, each paragraph and the full text are also candidates.
    """

    def find_keyword_passages(lower_text: Column) -> Column:
        lines = F.regexp_extract_all(lower_text, F.lit(_PASSAGE_PATTERN), 0)
        non_comment_lines = F.filter(
            lines, lambda line: ~line.rlike(rf"\A{_COMMENT_LINE_PATTERN}")
        )
        short_passages = F.concat(
            lines,
            F.flatten(
                F.transform(non_comment_lines, lambda line: F.split(line, r"\. "))
            ),
        )
        long_passages = F.array_append(F.split(lower_text, r"\n\s*\n"), lower_text)
        passages = F.when(
            is_license_file, F.concat(short_passages, long_passages)
        ).otherwise(short_passages)
        matches = F.array_distinct(
            F.filter(passages, lambda passage: passage.rlike(_LICENSE_KEYWORD_PATTERN))
        )
        return F.when(lower_text.rlike(_LICENSE_KEYWORD_PATTERN), matches).otherwise(
            F.array()
        )

    return let(F.lower(text), find_keyword_passages)


def _extract_terms(text: Column) -> Column:
    """Extract word unigrams and bigrams, dropping years since they don't identify a licence."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.zip_with(
            words,
            next_words,
            lambda word, next_word: F.concat(word, F.lit(" "), next_word),
        )
        return F.concat(words, F.array_compact(bigrams))

    words = F.regexp_extract_all(
        F.regexp_replace(F.lower(text), _YEAR_PATTERN, " "), F.lit(_WORD_PATTERN), 0
    )
    return let(words, append_bigrams)


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> LookupTable:
    """Index each ``term`` with its ``idf`` and ``postings`` (L2-normalized template weights)."""
    license_texts = {
        name: [*templates[name], f"SPDX-License-Identifier: {name}"]
        for name in templates
    }
    template_map = F.from_json(
        F.lit(json.dumps(license_texts)), "map<string, array<string>>"
    )
    texts_df = spark.range(1, numPartitions=1).select(
        F.explode(template_map).alias("license", "texts")
    )
    texts_df = texts_df.select(
        "license", F.posexplode("texts").alias("template", "text")
    )
    terms_df = texts_df.select(
        "license", "template", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    counts_df = terms_df.coalesce(1).groupBy("license", "template", "term").count()

    n_licenses = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weights_df = counts_df.withColumn("idf", 1 + F.log(len(license_texts) / n_licenses))
    weights_df = weights_df.withColumn("weight", (1 + F.log("count")) * F.col("idf"))
    norm = F.sqrt(
        F.sum(F.col("weight") ** 2).over(Window.partitionBy("license", "template"))
    )
    normalized_df = weights_df.withColumn("weight", F.col("weight") / norm)
    postings = F.collect_list(F.struct("license", "template", "weight")).alias(
        "postings"
    )
    return LookupTable(normalized_df.groupBy("term", "idf").agg(postings), ["term"])


def _find_best_matches(
    notices_df: DataFrame, vectors: LookupTable, min_cosine: float
) -> DataFrame:
    """Return the ``license`` and ``cosine`` of the best passage match for each ``digest``."""
    passage_keys = ("digest", "number")
    passages_df = notices_df.select(
        "digest", F.posexplode("passages").alias("number", "text")
    )
    terms_df = passages_df.select(
        *passage_keys, F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    counts_df = vectors.attach(
        terms_df.groupBy(*passage_keys, "term").count(), "digest", "left"
    )

    # Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF of 1.
    weights_df = counts_df.withColumn(
        "own", (1 + F.log("count")) * F.coalesce("idf", F.lit(1.0))
    )
    norm = F.sqrt(F.sum(F.col("own") ** 2).over(Window.partitionBy(*passage_keys)))
    postings_df = weights_df.withColumn("own", F.col("own") / norm).select(
        "*", F.inline("postings")
    )
    cosine = F.round(F.sum(F.col("own") * F.col("weight")), 6).alias("cosine")
    scores_df = postings_df.groupBy(*passage_keys, "license", "template").agg(cosine)
    best_df = (
        scores_df.filter(F.col("cosine") >= min_cosine)
        .groupBy("digest")
        .agg(_best_match_agg().alias("best"))
    )
    return best_df.select("digest", "best.*")


def _best_match_agg(*extra_cols: Column) -> Column:
    """Build an aggregate selecting the top-ranked ``license``, ``cosine`` and ``extra_cols``."""
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("cosine"),
        "license",
        *extra_cols,
    )
    return F.min_by(F.struct("license", "cosine", *extra_cols), sort_key)


def _resolve_inherited_licenses(
    directories_df: DataFrame, dir_licenses_df: DataFrame
) -> DataFrame:
    """Return the licence (``bequest``) of each ``directory`` or its nearest licensed ancestor."""
    depths = F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))
    levels_df = directories_df.select("directory", F.explode(depths).alias("depth"))
    ancestor = F.expr(
        "if(depth = 0, '', substring_index(directory, '/', depth) || '/')"
    )
    ancestor_lookup = LookupTable(
        dir_licenses_df.withColumnRenamed("directory", "ancestor"), ["ancestor"]
    )
    matches_df = ancestor_lookup.attach(
        levels_df.withColumn("ancestor", ancestor), "directory"
    )
    return matches_df.groupBy("directory").agg(
        F.max_by("bequest", "depth").alias("bequest")
    )
