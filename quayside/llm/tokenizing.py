"""Pre-tokenization: split texts into units that a tokenizer encodes independently.

A pre-token starts at a space or line feed that follows a visible character. Word-level, byte-level
and SentencePiece BPE never merge across these boundaries, so a text's token ids are exactly the
concatenated ids of its pre-tokens, and each distinct pre-token only needs to be encoded once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Collection
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from quayside.llm.batches import to_binary_array, get_string_buffers
from quayside.llm.words import EncodedWords

TOKEN_ID_DTYPE = np.dtype("<u4")

# Marks a text's first pre-token, which some tokenizers treat differently. Never occurs in UTF-8.
_TEXT_START_MARKER = 0xFF
# Placeholder for the preceding text when encoding a non-initial pre-token.
_SENTINEL_CHAR = "a"
_PUNCTUATION = '.,;:!?"()-/#$%&*'
_END_OF_CYRILLIC = 0x0530
_PROBE_TEXT = (
    " Two  spaces,\ttabs and\r\n\nlines: it's 1,024 times  of the café's 東京 price. \n"
)


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def split_pretokens(texts: pa.Array) -> EncodedWords:
    """Split non-null texts into binary pre-tokens. An empty text still produces one pre-token."""
    data, byte_offsets = get_string_buffers(texts)
    data = np.insert(data, byte_offsets[:-1], _TEXT_START_MARKER)
    candidates = np.flatnonzero(
        (data == 0x20) | (data == 0x0A) | (data == _TEXT_START_MARKER)
    )
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # All non-ASCII whitespace, and SentencePiece's space marker, starts with one of these bytes.
    may_follow_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_text_start = data[candidates] == _TEXT_START_MARKER
    is_boundary = is_text_start | (
        (prev1 > 0x20) & (prev1 != _TEXT_START_MARKER) & ~may_follow_space
    )
    encoded = pc.dictionary_encode(
        to_binary_array(data, np.append(candidates[is_boundary], len(data)))
    )
    offsets = np.append(np.flatnonzero(is_text_start[is_boundary]), len(encoded))
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )


class TokenizerFile(NamedTuple):
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a tokenizer file on the driver, which ships its content to the executors.

        Raises ValueError if a probe text shows that the tokenizer merges across pre-tokens.
        """
        file = cls(Path(path).suffix, Path(path).read_bytes())
        encoder = file.encoder()
        probe = split_pretokens(pa.array([_PROBE_TEXT]))
        ids = encoder.encode_pretokens(probe.vocabulary.take(probe.codes).to_pylist())
        if [b"".join(ids)] != encoder.encode_texts([_PROBE_TEXT]):
            raise ValueError(f"{path} has tokens that reach across white space")
        return file

    def encoder(self) -> Encoder:
        """Load the tokenizer."""
        if self.suffix == ".json":
            return _JsonEncoder(self.content)
        if self.suffix == ".model":
            return _SentencePieceEncoder(self.content)
        raise ValueError(
            f"a tokenizer file ends in .json or .model, not {self.suffix!r}"
        )


class Encoder:
    """Encodes text as little-endian uint32 token ids, without adding special tokens."""

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Return the token ids of each full text."""
        raise NotImplementedError

    def encode_pretokens(self, pretokens: list[bytes]) -> list[bytes]:
        """Return the token ids that each pre-token contributes to any text containing it."""
        prefix_len = len(self.encode_texts([_SENTINEL_CHAR])[0])
        texts = [
            (
                p[1:].decode()
                if p[0] == _TEXT_START_MARKER
                else _SENTINEL_CHAR + p.decode()
            )
            for p in pretokens
        ]
        encoded = zip(pretokens, self.encode_texts(texts))
        return [
            ids if pretoken[0] == _TEXT_START_MARKER else ids[prefix_len:]
            for pretoken, ids in encoded
        ]


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        return list(map(_pack_ids, self._model.encode(texts, num_threads=1)))


class _JsonEncoder(Encoder):
    """Hugging Face encoder with a fast path that passes plain words directly to the model.

    The fast path skips normalization and pre-tokenization, which cost more than BPE merging. The
    eligible characters and their normalized forms are determined by probing the tokenizer.
    """

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling, self._plain_word = self._learn_plain_words()

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [_pack_ids(encode(text, add_special_tokens=False).ids) for text in texts]

    def encode_pretokens(self, pretokens: list[bytes]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        prefix_ids = []
        suffixes = []
        for pretoken in pretokens:
            if match := self._plain_word.match(pretoken.decode(errors="replace")):
                tokens = tokenize(match[1].translate(self._spelling))
                prefix_ids.append(_pack_ids([token.id for token in tokens]))
                suffixes.append(match[2].encode())
            else:
                prefix_ids.append(b"")
                suffixes.append(pretoken)
        unique_suffixes = list(set(suffixes) - {b""})
        suffix_ids = {
            b"": b"",
            **dict(zip(unique_suffixes, super().encode_pretokens(unique_suffixes))),
        }
        return [ids + suffix_ids[suffix] for ids, suffix in zip(prefix_ids, suffixes)]

    def _learn_plain_words(self) -> tuple[dict[int, str], re.Pattern]:
        """Return a translation table and a regex capturing a space-prefixed word and its suffix."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        baseline = (
            self._splits("a b") if self._tokenizer.pre_tokenizer is not None else []
        )
        if len(baseline) != 2 or not all(
            token.startswith(("<", "[")) for token in added_tokens
        ):
            return {}, re.compile("(?!)")

        first_word, second_word = baseline
        spaces = [space for space in " \n" if self._splits(f"a{space}b") == baseline]
        punctuation = [
            punct
            for punct in _PUNCTUATION
            if self._splits(f"a b{punct}b")[:2] == baseline
        ]
        letter_map = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            *leading_splits, last_split = self._splits(f"a b{letter}b")
            if leading_splits == [first_word]:
                letter_map[letter] = last_split[len(second_word) : -1]
        space, letter, punct = map(_regex_char_class, (spaces, letter_map, punctuation))
        translation_table = str.maketrans(
            dict.fromkeys(spaces, second_word[:-1]) | letter_map
        )
        return translation_table, re.compile(rf"(?s)({space}{letter}++)(\Z|{punct}.*)")

    def _splits(self, text: str) -> list[str]:
        if (normalizer := self._tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            split for split, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _regex_char_class(characters: Collection[str]) -> str:
    return f"[{re.escape(''.join(characters))}]" if characters else "(?!)"


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
