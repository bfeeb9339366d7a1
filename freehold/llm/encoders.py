"""A common interface for tokenizers. None of them adds special tokens, truncates or pads.

A ``.json`` file produces the same ids as the ``tokenizers`` library, and a ``.model`` file as ``sentencepiece``.
Two common kinds of ``.json`` tokenizer have an equivalent fast path, selected from the file's config.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

# Pre-tokenizer patterns for byte-level BPE and for word-level BPE that drops whitespace.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Normalizers that treat each whitespace-separated word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_WORD_BATCH_SIZE = 2000


class Vocabulary(NamedTuple):
    """The content of a tokenizer file, read once and serialized with the tasks so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Read ``filename`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{filename} is neither a .json nor a .model tokenizer.")
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        if self.suffix == ".model":
            return SentencePieceEncoder(self.content)
        config = json.loads(self.content)
        if ByteLevelEncoder.suits(config):
            return ByteLevelEncoder(self.content, config)
        return (
            WordwiseEncoder(self.content)
            if WordwiseEncoder.suits(config)
            else JsonEncoder(self.content)
        )


class EncodedText(NamedTuple):
    """Token ``ids`` and ``units``: pre-tokens that no token crosses, each as (character offset, first token index)."""

    ids: list[int]
    units: list[tuple[int, int]]


class Encoder:
    """Base class for encoding text as token ids."""

    # Maximum distance, in characters, over which splitting a text inside a special token can change adjacent units.
    reach = 0

    def ids(self, text: str) -> Sequence[int]:
        raise NotImplementedError

    def with_offsets(self, text: str) -> EncodedText:
        raise NotImplementedError

    def counts(self, texts: list[str]) -> Sequence[int]:
        return [len(self.ids(text)) for text in texts]


class SentencePieceEncoder(Encoder):
    """Encoder for a ``sentencepiece`` model. Its units are words, unless the vocabulary has multi-word pieces."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._keeps_words_apart = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.reach = max(map(len, pieces))

    def ids(self, text: str) -> Sequence[int]:
        return self._model.encode(text)

    def with_offsets(self, text: str) -> EncodedText:
        encoding = self._model.encode(text, return_type="offset_mapping")
        pieces = encoding["pieces"] if self._keeps_words_apart else []
        unit_starts = [
            i
            for i in range(1, len(pieces))
            if pieces[i][0] == "▁" and pieces[i - 1][-1] != "▁"
        ]
        return EncodedText(
            encoding["ids"], [(encoding["offsets"][i][0], i) for i in unit_starts]
        )


class JsonEncoder(Encoder):
    """Encoder for any ``tokenizers`` file. Its units come from the pre-tokenizer."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = max((len(token.content) for token in special_tokens), default=0)

    def ids(self, text: str) -> Sequence[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def with_offsets(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        unit_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
        return EncodedText(encoding.ids, [(offsets[i][0], i) for i in unit_starts])


class WordwiseEncoder(JsonEncoder):
    """Encoder for tokenizers that drop whitespace, so a text's token count is the sum of its per-word counts.

    Each distinct word is encoded once and its count cached, up to a fixed cache size.
    """

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._known: dict[str, int] = {}

    @staticmethod
    def suits(config: dict) -> bool:
        expected_split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        return (
            _is_plain_bpe(config)
            and all(
                step in _WORDWISE_NORMALIZERS
                for step in _get_stage_steps(config["normalizer"], "normalizers")
            )
            and pre_tokenizers[:1] == [expected_split]
            and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        )

    def counts(self, texts: list[str]) -> Sequence[int]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        tokens_per_word = self._word_counts(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )[dict_encoded.indices.to_numpy()]
        return np.diff(
            np.concatenate([[0], tokens_per_word.cumsum()])[words.offsets.to_numpy()]
        )

    def _word_counts(self, words: np.ndarray) -> np.ndarray:
        counts = np.array([self._known.get(word, -1) for word in words], np.int64)
        for indices in map(
            list, batched(np.flatnonzero(counts < 0).tolist(), _WORD_BATCH_SIZE)
        ):
            uncached_words = words[indices].tolist()
            word_ids = self._tokenizer.encode(
                uncached_words, is_pretokenized=True, add_special_tokens=False
            ).word_ids
            counts[indices] = batch_counts = np.bincount(
                np.array(word_ids, np.int64), minlength=len(uncached_words)
            )
            if len(self._known) < _MAX_CACHED_WORDS:
                pairs = zip(uncached_words, batch_counts.tolist(), strict=True)
                self._known.update(
                    pair for pair in pairs if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
                )
        return counts


class ByteLevelEncoder(JsonEncoder):
    """Encoder for byte-level BPE with ids in merge order. Uses ``tiktoken``, which merges several times faster."""

    def __init__(self, content: bytes, config: dict) -> None:
        super().__init__(content)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # The vocabulary maps each byte to one character: itself if printable, else the next code point from 256 up.
        printable = set(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - printable), start=256)
        )
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @staticmethod
    def suits(config: dict) -> bool:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if not (
            _is_plain_bpe(config)
            and not (
                config["normalizer"]
                or model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            <= pre_tokenizer.items()
        ):
            return False
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        regular_tokens = model["vocab"].keys() - {
            token["content"] for token in config["added_tokens"]
        }
        return merge_ids == sorted(set(merge_ids)) and len(regular_tokens) == 256 + len(
            merge_ids
        )

    def ids(self, text: str) -> Sequence[int]:
        try:
            return self._merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million characters of the same class.
            return super().ids(text)


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _is_plain_bpe(config: dict) -> bool:
    """Check for BPE without dropout whose special tokens contain no whitespace and match in any context."""
    return (
        config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
