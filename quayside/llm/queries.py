"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has 0/1
``quality`` and ``toxic`` labels for a subset of documents. ``pages`` has ``page_id``, ``url`` and
``html``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import packing, quality
from quayside.llm.html_text import extract_text
from quayside.llm.jaccard import JaccardJoin
from quayside.llm.language import fit_language_model, identify_languages
from quayside.llm.mixing import plan_mixture
from quayside.llm.secret_samples import generate_labelled_samples
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizing import tokenizer_path
from quayside.operators.frames import use_all_cores
from quayside.sources.tables import table_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
DOMAIN_WEIGHTS = {"prose": 0.95, "junk": 0.04, "toxic": 0.01}


def read_corpus(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "documents",
    partition_key: str = "doc_id",
) -> DataFrame:
    """Read a text table, partitioned to use all cores even if it is small."""
    return use_all_cores(
        spark.read.parquet(table_path(data_dir, table_name)), partition_key
    )


def read_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled document's ``domain``: toxic if flagged, else junk or prose by quality."""
    quality_domain = F.when(F.col("quality") == 0, "junk").when(
        F.col("quality") == 1, "prose"
    )
    domain = (
        F.when(F.col("toxic") == 1, "toxic").otherwise(quality_domain).alias("domain")
    )
    return spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", domain)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def plan_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, and its checksum."""
    docs = read_corpus(spark, data_dir)
    pieces_df = packing.tokenize_and_split_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    checksums_df = pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.assign_pieces_to_sequences(checksums_df, packing.count_shards(docs))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and apply the basic and standard policies."""
    metrics_df = quality.apply_policy(
        quality.compute_quality_metrics(read_corpus(spark, data_dir))
    )
    metrics_df = metrics_df.withColumn(
        "base_failed", ~quality.BASIC_POLICY.keeps(F.col("failures"))
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "policy", "failures"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third from training for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def mix_document_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match ``DOMAIN_WEIGHTS``."""
    docs = read_corpus(spark, data_dir)
    labels_df = read_domain_labels(spark, data_dir)
    mixture_df = plan_mixture(docs, labels_df, DOMAIN_WEIGHTS)
    posteriors = (
        F.coalesce(F.col("posteriors")[name], F.lit(0.0)).alias(f"p_{name}")
        for name in DOMAIN_WEIGHTS
    )
    return mixture_df.select("doc_id", "n_tokens", *posteriors, "rate", "n_copies")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of every web page."""
    return extract_text(read_corpus(spark, data_dir, "pages", "page_id"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with word-trigram Jaccard similarity >= 0.9."""
    return JaccardJoin(
        read_corpus(spark, data_dir), n_words=3, threshold=0.9
    ).components()
