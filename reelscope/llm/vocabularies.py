"""Public tokenizers, read from their files where the job is submitted and sent along to the executors."""

import base64
import hashlib
import json
import os
import string
from abc import ABC, abstractmethod
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from reelscope.llm.arrays import (
    encode_byte_pairs,
    flatten_bytes,
    flatten_ids,
    to_python_values,
)
from reelscope.llm.piece_cache import ProcessLocalCacheMixin, PieceCache
from reelscope.llm.pretokenize import WHITE_SPACE, all_code_points

_TEXTS_PER_CALL = 1024
# SentencePiece writes a space as this character, and reads the character as a space.
_SPACE_MARK = "▁"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """The file `name` in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """A rank file: on each line, a token in base 64 and its number."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class LibraryTokenizer(ProcessLocalCacheMixin, ABC):
    """Gives exactly the ids of a tokenizer's own library, with no added tokens, truncation or padding.

    Where its file shows that words are encoded independently, the library sees each distinct word once instead
    of every text. Any other tokenizer is given whole texts.
    """

    library: str
    vocabulary_size: int
    word_by_word: bool

    def __init__(self, content: bytes):
        self._content = content

    @property
    def digest(self) -> str:
        """Changes with the tokenizer's file and with the version of its library."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self._content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and their offsets by text."""
        if not self.word_by_word:
            return self._call_library(texts)
        data, offsets, is_cut = self._find_words(texts)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        ids, by_word = self._cache.expand(data, cuts)
        return ids, by_word[np.searchsorted(cuts, offsets)]

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._call_library, np.uint32)

    def _call_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = to_python_values(texts.cast(pa.large_string()))
        calls = (
            strings[at : at + _TEXTS_PER_CALL]
            for at in range(0, len(strings), _TEXTS_PER_CALL)
        )
        return flatten_ids([ids for call in calls for ids in self._ids(call)])

    @abstractmethod
    def _ids(self, texts: list[str]) -> list[list[int]]:
        """One call of the library."""

    @abstractmethod
    def _find_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to encode, their offsets by text, and for each position whether a cut there changes no id."""


class JsonTokenizer(LibraryTokenizer):
    """A `.json` file of the tokenizers library."""

    library = "tokenizers"

    def __init__(self, content: bytes):
        super().__init__(content)
        spec = json.loads(content)
        splitter = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        self.vocabulary_size = (
            max(tokenizers.Tokenizer.from_buffer(content).get_vocab().values()) + 1
        )
        self.word_by_word = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not (
                splitter.get("add_prefix_space")
                or spec.get("normalizer")
                or spec["model"].get("dropout")
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
            and not any(set(token["content"]) & set(WHITE_SPACE) for token in added)
        )
        # The byte-level split pattern always ends a match between these neighbours, unless an added token has them.
        spaces = list(string.whitespace.encode())
        self._ends_match = np.zeros((256, 256), bool)
        self._ends_match[:, spaces] = True
        self._ends_match[spaces, :] = False
        self._ends_match[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in added:
            self._ends_match.put(
                encode_byte_pairs(np.frombuffer(token["content"].encode(), np.uint8)),
                False,
            )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _find_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        pairs = encode_byte_pairs(data)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = self._ends_match.take(pairs)
        # A run of white space must stay whole, also where it holds characters of several bytes.
        wide_space_ends = [
            int.from_bytes(space.encode()[-2:])
            for space in WHITE_SPACE
            if not space.isascii()
        ]
        after_wide = np.flatnonzero(is_cut[2:] & (data[1:] >= 0x80))
        is_cut[after_wide[np.isin(pairs[after_wide], wide_space_ends)] + 2] = False
        # A lone line break before a visible ASCII character is a match of its own.
        is_cut[1:-1] |= is_cut[:-2] & (pairs > 0x0A20) & (pairs < 0x0A7F)
        return data, offsets, is_cut


class SentencePieceTokenizer(LibraryTokenizer):
    """A `.model` file of the sentencepiece library."""

    library = "sentencepiece"

    def __init__(self, content: bytes):
        super().__init__(content)
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = model.get_piece_size()
        probe = f"  {all_code_points()}  "
        changes_only_spaces = model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        pieces = model.id_to_piece(list(range(self.vocabulary_size)))
        self.word_by_word = (
            changes_only_spaces
            and _SPACE_MARK in pieces
            and not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        )

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # Each word starts with a space, which the model puts back as the one that it adds before any text.
        return self._model.encode(
            [word[1:] for word in texts] if self.word_by_word else texts, num_threads=1
        )

    def _find_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = (
            (data[1:] == 0x20)
            & (data[:-1] != 0x20)
            & (data[:-1] != _SPACE_MARK.encode()[-1])
        )
        is_cut[offsets[1:] - 1] = False
        return data, offsets, is_cut


def load_tokenizer(path: str | Path) -> LibraryTokenizer:
    """The tokenizer in a `.json` or `.model` file."""
    path = Path(path)
    kinds = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if path.suffix not in kinds:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return kinds[path.suffix](path.read_bytes())
