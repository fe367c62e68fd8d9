"""Test pre-tokenization and token counts against reference tokenizers run on the full text."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.queries import COUNTING_TOKENIZER, count_document_tokens
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizing import TokenizerFile, split_pretokens, tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows_equal

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85   　▁̸̣́",
    *"aéßİΣ한ᅡ東😀ﬁ'<.1\x00",
    *("  ", "the", "'s", "<s>", "<|endoftext|>", " "),
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pretoken_encoding_matches_full_text_encoding(name):
    reference_encode = load_reference_encoder(name)
    encoder = TokenizerFile.read(tokenizer_path(name)).encoder()
    text_strategy = (
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_matches_reference(batch):
        pretokens = split_pretokens(pa.array(batch))
        token_ids = encoder.encode_pretokens(pretokens.vocabulary.to_pylist())
        for text, codes in zip(
            batch, np.split(pretokens.codes, pretokens.offsets[1:-1])
        ):
            concatenated_ids = b"".join(token_ids[code] for code in codes)
            assert np.frombuffer(concatenated_ids, "<u4").tolist() == reference_encode(
                text
            )

    assert_matches_reference()


@pytest.mark.parametrize("name", TOKENIZER_FILES[1:])
def test_unicode_words_with_trailing_punctuation_match_reference(name):
    rng = random.Random(0)
    chars = [chr(code_point) for code_point in range(0x21, 0x600)]
    text = "start"
    for char in chars * 12:
        word = "".join(
            rng.choices([char, *"esT", rng.choice(chars)], k=rng.randint(1, 4))
        )
        suffix = rng.choice(string.punctuation) + rng.choice(FRAGMENTS)
        text += rng.choice(" \n") + word + rng.choice(["", suffix])
    pretokens = split_pretokens(pa.array([text]))
    ordered_pretokens = pretokens.vocabulary.take(pretokens.codes).to_pylist()
    token_ids = (
        TokenizerFile.read(tokenizer_path(name))
        .encoder()
        .encode_pretokens(ordered_pretokens)
    )
    assert np.frombuffer(b"".join(token_ids), "<u4").tolist() == load_reference_encoder(
        name
    )(text)


def test_rejects_tokenizer_that_merges_across_whitespace(tmp_path):
    vocabulary = {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 4}
    model = tokenizers.models.BPE(vocabulary, [("f", " "), ("f ", "t")])
    tokenizers.Tokenizer(model).save(f"{tmp_path}/phrases.json")
    with pytest.raises(ValueError, match="across white space"):
        TokenizerFile.read(f"{tmp_path}/phrases.json")


def test_count_document_tokens(spark, corpus_dir, corpus):
    encode = load_reference_encoder(COUNTING_TOKENIZER)
    expected_counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(encode(doc["text"])))
        for doc in corpus
    ]
    assert any(n_tokens > 4096 for *_, n_tokens in expected_counts)
    assert_rows_equal(
        count_document_tokens(spark, corpus_dir),
        [(*row, row[2] > 4096) for row in expected_counts],
    )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"), list(zip(TOKENIZER_FILES, [0, 500, 1 << 20]))
)
def test_edge_case_counts_match_reference_across_broadcast_limits(
    odd_docs, name, broadcast_bytes
):
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        count_tokens(odd_docs, tokenizer_path(name), broadcast_bytes), expected
    )


def test_handles_empty_input(no_docs):
    assert_rows_equal(count_tokens(no_docs, tokenizer_path(COUNTING_TOKENIZER)), [])
