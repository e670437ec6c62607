"""Split texts into pre-tokens, the units within which a tokenizer applies merges.

A text's token IDs are the concatenated IDs of its pre-tokens, and a corpus has few distinct
pre-tokens. This module splits whole columns, so the tokenizer only encodes deduplicated pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelwright.llm.blocks import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    group_segments_by_size,
)

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# (file name, content). A plain tuple, as executors couldn't load a broadcast of our own classes.
TokenizerFile = tuple[str, bytes]

_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
_SAMPLE_OF_KIND = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
# Splitting allocates about 30 bytes of arrays per byte of text.
_SPLIT_CHUNK_BYTES = 2**17

# Vocabularies represent a space as U+2581 or, in byte-level models, as U+0120.
_LONE_SPACE = re.compile(r"(?<=[^\s\u2581]) (?=[^\s\u2581])")
_INNER_SPACE = re.compile(r"[^\s\u2581\u0120][ \u2581\u0120]")
_PROBE_TEXT = " It's one of  12,345 cafés (or 日本) .\n\n\tThe end "

# Byte-level models map a byte to its Latin-1 character, or to a code point >= 256 if non-printable.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = range(256, 256 + len(_NON_PRINTABLE_BYTES))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return str(Path(folder) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[TokenizerFile]:
    """Validate and broadcast a tokenizer. Raise `ValueError` if its tokens may span pre-tokens."""
    file = Path(path).name, Path(path).read_bytes()
    load_tokenizer(file)
    return spark.sparkContext.broadcast(file)


def load_tokenizer(file: TokenizerFile) -> PreTokenizer:
    """Load a `sentencepiece` model if the name ends in `.model`, else a `tokenizers` JSON file."""
    name, content = file
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_proto=content, num_threads=1)
        return _WordPreTokenizer(
            {model.id_to_piece(n): n for n in range(len(model))}, model.encode
        )

    config = json.loads(content)
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the word cache: each pre-token is encoded once, and the worker would never free it.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    if config["model"].get("dropout"):
        raise ValueError(f"{name} merges at random")
    if _is_plain_byte_level(config):
        return _ByteLevelPreTokenizer(tokenizer)
    vocabulary = tokenizer.get_vocab()
    return _WordPreTokenizer(
        vocabulary, lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


class PreTokenizedBatch(NamedTuple):
    """Dictionary-encoded pre-tokens: text n is `distinct[codes[offsets[n] : offsets[n + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class PreTokenizer(ABC):
    """Per-task tokenizer wrapper that splits texts into pre-tokens and encodes them."""

    @abstractmethod
    def largest_id(self) -> int:
        """Return the highest token ID in the vocabulary."""

    @abstractmethod
    def split(self, texts: pa.Array) -> PreTokenizedBatch:
        """Split texts into pre-tokens. The texts must not be null."""

    @abstractmethod
    def _encode(self, pre_tokens: pa.Array) -> Iterator[list[int]]: ...

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        return pa.array([len(ids) for ids in self._encode(pre_tokens)], pa.int32())

    def ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token IDs of each pre-token."""
        flat_ids, offsets = [], [0]
        for ids in self._encode(pre_tokens):
            flat_ids += ids
            offsets.append(len(flat_ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(flat_ids, pa.uint32())
        )


class _WordPreTokenizer(PreTokenizer):
    """Pre-tokenizer for models that encode space-separated words independently."""

    def __init__(
        self, vocabulary: Mapping[str, int], encode: Callable[[str], list[int]]
    ) -> None:
        self._largest_id = max(vocabulary.values())
        self._encode_text = encode
        per_word_ids = [
            token_id
            for word in _LONE_SPACE.split(_PROBE_TEXT)
            for token_id in encode(word)
        ]
        if per_word_ids != encode(_PROBE_TEXT) or any(
            map(_INNER_SPACE.search, vocabulary)
        ):
            raise ValueError(
                "the tokenizer is neither plain byte-level nor one that splits words"
            )

    def largest_id(self) -> int:
        return self._largest_id

    def split(self, texts: pa.Array) -> PreTokenizedBatch:
        words = pa.array(
            map(_LONE_SPACE.split, texts.to_pylist()), pa.list_(pa.string())
        )
        encoded = words.flatten().dictionary_encode()
        return PreTokenizedBatch(
            encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
        )

    def _encode(self, pre_tokens: pa.Array) -> Iterator[list[int]]:
        return map(self._encode_text, pre_tokens.to_pylist())


class _ByteLevelPreTokenizer(PreTokenizer):
    """Pre-tokenizer for byte-level models with the standard split pattern and no normalisation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def split(self, texts: pa.Array) -> PreTokenizedBatch:
        """Split texts at the same boundaries as the tokenizer's own regex.

        A pre-token is a run of letters, numbers or other symbols with an optional leading space, a
        run of the remaining whitespace, or a special token. An apostrophe stays attached to the
        letters after it, so the tokenizer handles contractions itself.
        """
        data, text_offsets = from_binary_array(texts)
        groups = group_segments_by_size(text_offsets, _SPLIT_CHUNK_BYTES)
        starts = [
            self._starts(texts[first:last]) + text_offsets[first]
            for first, last in groups
        ]
        offsets = np.concatenate([*starts, text_offsets[-1:]])
        encoded = to_binary_array(data, offsets).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        return PreTokenizedBatch(
            distinct, encoded.indices.to_numpy(), np.searchsorted(offsets, text_offsets)
        )

    def _encode(self, pre_tokens: pa.Array) -> Iterator[list[int]]:
        """Encode pre-tokens. Most need no further splitting and go directly to the model."""
        data, offsets = from_binary_array(pre_tokens)
        byte_chars = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        is_special = self._special.match
        for text, (start, end) in zip(
            pre_tokens.to_pylist(), pairwise(offsets.tolist())
        ):
            if "'" in text or is_special(text):
                yield self._tokenizer.encode(text, add_special_tokens=False).ids
            else:
                yield [token.id for token in tokenize(byte_chars[start:end])]

    def _starts(self, texts: pa.Array) -> np.ndarray:
        """Return the byte offset of each pre-token, relative to the start of the first text."""
        strings = texts.to_pylist()
        joined = "".join(strings)
        text_offsets = lengths_to_offsets([len(text) for text in strings])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(code_points)
        special_spans = [
            match.span()
            for start, end in pairwise(text_offsets.tolist())
            for match in self._special.finditer(joined, start, end)
        ]

        split_mask = np.zeros(len(code_points) + 1, bool)
        split_mask[text_offsets] = True
        split_mask[np.array(special_spans, np.int64)] = True
        inner_mask = split_mask[1:-1]
        prev_class = char_classes[:-1]
        next_class = char_classes[1:]
        whitespace_ends = np.flatnonzero(
            (prev_class == _BLANK) & (next_class != _BLANK) & ~inner_mask
        )
        inner_mask |= (prev_class != next_class) & ~(
            (code_points[:-1] == ord("'")) & (next_class == _LETTER)
        )
        split_mask[whitespace_ends] = True
        split_mask[whitespace_ends[code_points[whitespace_ends] == ord(" ")] + 1] = (
            False
        )
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        data = np.frombuffer(joined.encode(), np.uint8)
        return np.flatnonzero(data & 0xC0 != 0x80)[split_mask[:-1]]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        unseen = np.flatnonzero(np.bincount(code_points[char_classes == _UNSEEN]))
        # Classify with the tokenizer itself, since its Unicode tables may differ from Python's.
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in unseen:
            matches = (
                k
                for k, char in _SAMPLE_OF_KIND.items()
                if len(split(char + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _BLANK)
        return self._kinds.take(code_points) if len(unseen) else char_classes


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    flags = ("single_word", "lstrip", "rstrip")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )
