"""Synthetic test documents."""

import random
import re

from pyspark.sql import functions as F

from tests.support import frame


def generate_prose(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "ru", "sta", "vo", "tin", "dal")
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 14 + "\n") for word in words).strip()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, "  Two   WORDS \n"),
    (6, "two words"),
    (7, "naïve 東京 😀 é İstanbul ΟΔΟΣ a  b  c ▁ d▁ e <s> <|endoftext|> \x00 it's"),
    (8, generate_prose(8, 300)),
    (8, generate_prose(8, 300)),
    (9, generate_prose(9, 60)),
    (9, generate_prose(10, 70)),
    (None, generate_prose(11, 80)),
    (-(2**63), "1234 ... #### $%&"),
    (2**63 - 1, generate_prose(12, 400_000)),
    (13, "x" * 50_000),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    checksum col copies digest directory failures family fingerprint ids key lang_pred length
    license n_copies n_tokens n_words offset pos pretoken root row score secrets sequence_id start
    title value
""".split()


def create_documents_df(spark, rows):
    return frame(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )
