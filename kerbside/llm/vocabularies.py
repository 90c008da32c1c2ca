"""A common interface to pretrained tokenizer files, loaded once per Python worker."""

from __future__ import annotations

import base64
import codecs
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from kerbside.llm.texts import TokenizedTexts, release_unused_memory
from kerbside.llm.word_cache import TOKEN_TYPE, IdLists, WordCache

# Uses about 50 MB per worker.
CACHED_WORDS = 1_000_000
WORD_MARKER = "\x01"
# Latin, Greek and Cyrillic. No two of these letters compose into a single character.
ALPHABETIC_CODE_POINTS = range(0x530)
# Pre-tokenization pattern for tiktoken rank files. The group that consumes whitespace 2,048
# characters at a time changes no match; without it, a million spaces overflow the regex stack.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
    r"|(?:\s{2048}(?=\s\s))*\s+(?!\S)|\s+"
)
# Byte-level vocabularies map printable bytes to the same code point and the rest to 256 and up.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """Settings for converting texts to token IDs.

    Set ``by_word`` only for a vocabulary that discards whitespace. Words can then be encoded
    independently and cached, which produces the same IDs several times faster.
    """

    vocabulary_file: str
    end_id: int
    by_word: bool = False

    def ids(
        self, vocabulary: Vocabulary, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, without end tokens, and the text boundary offsets."""
        if self.by_word:
            return vocabulary.encode_words(TokenizedTexts.of(texts))
        encoded = [np.empty(0, TOKEN_TYPE), *vocabulary.encode(texts.to_pylist())]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])


class Vocabulary(ABC):
    """Base class for encoding texts as token IDs, without adding BOS or EOS tokens."""

    def __init__(self, greatest_id: int) -> None:
        release_unused_memory()
        self._cache = WordCache(CACHED_WORDS, greatest_id)

    @abstractmethod
    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token IDs of each full text."""

    def encode_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently and return the concatenated IDs and text offsets.

        Most words are cache hits, which makes this several times faster than ``encode``.
        """
        id_lists = self._cache.look_up(words.distinct, self._encode_alone).take(
            words.indices
        )
        return (
            id_lists.flat(),
            np.cumulative_sum(id_lists.counts, include_initial=True)[words.offsets],
        )

    @abstractmethod
    def _encode_alone(self, words: pa.Array) -> IdLists:
        """Return the token IDs of each word, encoded as if preceded by a space."""


class JsonVocabulary(Vocabulary):
    """Wraps a ``tokenizers`` JSON file. Special token strings are encoded as special tokens."""

    def __init__(self, content: bytes) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(max(self._tokenizer.get_vocab().values()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        return [
            np.array(encode([text], add_special_tokens=False)[0].ids, TOKEN_TYPE)
            for text in texts
        ]

    def token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) offsets in code points."""
        offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
        starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
        return starts, np.maximum(ends, starts + 1)

    def _encode_alone(self, words: pa.Array) -> IdLists:
        """Encode words, skipping normalisation and pre-tokenization for plain words.

        Those steps cost more than the merges themselves, and plain words need neither.
        """
        letters, punctuation = self._plain_characters
        if not (letters and punctuation):
            return self._encode_between_markers(words)
        is_piece, is_plain = (
            pc.match_substring_regex(words, rf"\A{pattern}\z").to_numpy(
                zero_copy_only=False
            )
            for pattern in (
                f"[{pc.utf8_lower(letters)}]+",
                f"[{letters}]+[{re.escape(punctuation)}]*",
            )
        )
        strategies = [
            (np.flatnonzero(is_piece), self._encode_pieces),
            (np.flatnonzero(is_plain & ~is_piece), self._encode_by_pieces),
            (np.flatnonzero(~is_plain), self._encode_between_markers),
        ]
        return IdLists.merged(
            *((indices, encode(words.take(indices))) for indices, encode in strategies)
        )

    @cached_property
    def _plain_characters(self) -> tuple[str, str]:
        """The letters and optional trailing punctuation that make up a plain (fast-path) word.

        The tokenizer is probed for characters that it lowercases, maps to their byte-level form and
        splits into exactly those two pieces. Characters that start a special token are excluded.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        special_prefixes = {token.content[0].lower() for token in special_tokens}

        def splits_into(word: str, *pieces: str) -> bool:
            if (
                normalizer is None
                or pre_tokenizer is None
                or special_prefixes.intersection(word.lower())
            ):
                return False
            actual = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word))
            return [piece for piece, _ in actual] == _to_byte_level(pieces)

        letters = [
            chr(code_point)
            for code_point in ALPHABETIC_CODE_POINTS
            if chr(code_point).isalpha()
        ]
        case_pairs = {
            letter + lower
            for letter, lower in zip(
                letters, _as_list(pc.utf8_lower(letters)), strict=True
            )
            if splits_into(f"{letter}a{lower}{letter}.", f"{lower}a{lower}{lower}", ".")
        }
        punctuation = (
            c
            for c in string.punctuation
            if splits_into(f"a{c}{c}.{c}", "a", f"{c}{c}.{c}")
        )
        return "".join(sorted(set().union(*case_pairs))), "".join(punctuation)

    def _encode_pieces(self, pieces: pa.Array) -> IdLists:
        ids, counts = [], []
        for tokens in map(
            self._tokenizer.model.tokenize, _to_byte_level(_as_list(pieces))
        ):
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return IdLists.in_a_row(np.array(ids, TOKEN_TYPE), np.array(counts, np.int64))

    def _encode_by_pieces(self, words: pa.Array) -> IdLists:
        """Encode the lowercased stem and trailing punctuation of each word separately.

        This lets "Word" and "word," reuse the cache entry for "word".
        """
        letters, punctuation = self._plain_characters
        stems = pc.utf8_lower(pc.ascii_rtrim(words, punctuation))
        suffixes = pc.utf8_ltrim(words, letters)
        pieces = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        interleaved = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        id_lists = self._cache.look_up(pieces.dictionary, self._encode_pieces).take(
            interleaved
        )
        return IdLists.in_a_row(
            id_lists.flat(), id_lists.counts[::2] + id_lists.counts[1::2]
        )

    def _encode_between_markers(self, words: pa.Array) -> IdLists:
        """Encode words in marker-delimited batches to amortize the tokenizer's per-call overhead."""
        words = _as_list(words)
        batches = [
            f" {WORD_MARKER} ".join([*words[i : i + 256], ""])
            for i in range(0, len(words), 256)
        ]
        marker_ids, *batch_ids = self.encode([WORD_MARKER, *batches])
        ids = np.concatenate([marker_ids, *batch_ids])
        marker_positions = (
            np.flatnonzero(ids == marker_ids[0]) if len(marker_ids) == 1 else []
        )
        if len(marker_positions) != len(words) + 1:
            return IdLists.of(self.encode(words))
        return IdLists(ids, marker_positions[:-1] + 1, np.diff(marker_positions) - 1)


class TiktokenVocabulary(Vocabulary):
    """Wraps a ``tiktoken`` file of byte strings and their merge ranks."""

    def __init__(self, content: bytes) -> None:
        lines = (line.partition(b" ") for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        ids = list(ranks.values())
        super().__init__(max(ids))
        self._sizes = np.zeros(max(ids) + 1, np.int64)
        self._sizes[ids] = [len(token) for token in ranks]
        self.is_fallback = np.zeros(max(ids) + 1, bool)
        self.is_fallback[ids] = [
            token.decode(errors="ignore").encode() != token for token in ranks
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encode_one(text) for text in texts]

    def token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token offsets as ``JsonVocabulary.token_spans`` does.

        A token that covers part of a multi-byte character spans the whole character.
        """
        byte_lengths = self._sizes[self._encode_one(text)]
        byte_ends = np.cumsum(byte_lengths)
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    def _encode_alone(self, words: pa.Array) -> IdLists:
        return IdLists.of(
            [self._encoding.encode_ordinary(f" {word}") for word in _as_list(words)]
        )

    def _encode_one(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=())


class SentencePieceVocabulary(Vocabulary):
    """Wraps a ``sentencepiece`` model."""

    def __init__(self, content: bytes) -> None:
        model = self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(model.vocab_size())
        super().__init__(ids[-1])
        self.is_fallback = np.array(
            [model.is_byte(i) or model.is_unknown(i) for i in ids]
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(ids, TOKEN_TYPE)
            for ids in self._model.encode(texts, num_threads=1)
        ]

    def _encode_alone(self, words: pa.Array) -> IdLists:
        return IdLists.of(
            self._model.encode(_as_list(words), num_threads=1) if len(words) else []
        )


VOCABULARY_TYPES = {
    ".json": JsonVocabulary,
    ".tiktoken": TiktokenVocabulary,
    ".model": SentencePieceVocabulary,
}


def broadcast_vocabulary(spark: SparkSession, path: str, *kinds: str) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes), which executors load as a ``Vocabulary``.

    Only the driver needs access to ``path``. Its extension must be in ``kinds``, if any are given.
    """
    suffix = Path(path).suffix
    allowed_suffixes = kinds or tuple(VOCABULARY_TYPES)
    if suffix not in allowed_suffixes:
        raise ValueError(
            f"{path} is not a tokenizer file of the kinds {', '.join(allowed_suffixes)}"
        )
    return spark.sparkContext.broadcast(
        _DeferredVocabulary(VOCABULARY_TYPES[suffix], Path(path).read_bytes())
    )


def _as_list(values: pa.Array) -> list:
    """Convert to a list several times faster than ``to_pylist``, which creates a scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _to_byte_level(pieces: Sequence[str]) -> list[str]:
    """Convert pieces to their byte-level representation. Pieces must not contain spaces."""
    text, _ = codecs.charmap_decode(
        " ".join([*pieces, ""]).encode(), "strict", _BYTE_TO_UNICODE
    )
    return text.split(_BYTE_TO_UNICODE[ord(" ")])[:-1]


class _DeferredVocabulary:
    """Unpickles as ``kind(content)``. Workers reuse that instance and its cache across tasks."""

    def __init__(self, kind: type[Vocabulary], content: bytes) -> None:
        self._call = _PickledCall(kind, content)

    def __reduce__(self) -> tuple:
        # Broadcasts use standard pickle, which would serialize the class by reference.
        return cloudpickle.loads, (cloudpickle.dumps(self._call),)


class _PickledCall:
    def __init__(self, func: type[Vocabulary], *args: object) -> None:
        self._reduced = func, args

    def __reduce__(self) -> tuple:
        return self._reduced
