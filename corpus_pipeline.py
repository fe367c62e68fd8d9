"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is materialized to shared storage, so executor loss never recomputes an earlier stage.
All stages except the last return the ``documents`` columns and drop any others. Every stage
processes the full document text and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.jaccard import drop_near_duplicates
from quayside.llm.language import fit_language_model, identify_languages
from quayside.llm.mixing import plan_mixture, resample
from quayside.llm.packing import pack_documents
from quayside.llm.secret_samples import generate_labelled_samples
from quayside.llm.secret_scan import fit_secret_model, redact_secrets
from quayside.llm.tokenizing import tokenizer_path
from quayside.workspace import scratch_folder, materialize_table

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and set ``lang`` to its prediction.

    Drops documents whose language is ambiguous or whose text is null or contains no letters. If no
    document is labelled, no language can be identified and the result is empty.
    """
    predictions_df = identify_languages(
        docs.select(*OUTPUT_COLUMNS), fit_language_model(docs)
    )
    return (
        predictions_df.filter("NOT ambiguous")
        .withColumn("lang", F.col("lang_pred"))
        .select(*OUTPUT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest ID in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Duplicate
    rows are reduced to one. Documents with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs.select(*OUTPUT_COLUMNS), n_words=5, threshold=0.8)


def redact_found_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace detected secrets with placeholders and recompute ``n_chars``. No rows are dropped.

    Null text remains null and has a null length.
    """
    redacted_df = redact_secrets(
        docs.select(*OUTPUT_COLUMNS), fit_secret_model(generate_labelled_samples(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_domain_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample junk and toxic text to their target weights, keeping as much prose as they allow.

    Nothing is upsampled, since the corpus has just been deduplicated. Rows with the same ID are
    kept or dropped together, and rows with a null ID are kept. If no document is labelled, all
    rows are kept.
    """
    docs = docs.select(*OUTPUT_COLUMNS)
    labels_df = queries.read_domain_labels(spark, sf_dir)
    return resample(
        docs, plan_mixture(docs, labels_df, queries.DOMAIN_WEIGHTS, max_rate=1.0)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs in chunks, each with its position in a 2048-token sequence.

    Null or empty text produces only the end-of-document token.
    """
    return pack_documents(
        docs, tokenizer_path(queries.PACKING_TOKENIZER), queries.END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("secret_scan", redact_found_secrets),
    ("mixing", mix_to_domain_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = queries.read_corpus(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "pipeline") as scratch_dir:
        for _, stage in intermediate_stages:
            docs = materialize_table(stage(spark, docs, sf_dir), scratch_dir)
        return materialize_table(final_stage(spark, docs, sf_dir))
