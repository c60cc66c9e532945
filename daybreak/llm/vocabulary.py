"""A byte-level BPE vocabulary, loaded from a tokenizer JSON file."""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from daybreak.llm.batches import lengths_to_offsets
from daybreak.llm.words import code_points

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization splits text into these contractions and runs of one character class.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPACE, _LETTER, _NUMBER = 1, 2, 3
_CLASS_PATTERNS = {_SPACE: r"\s+", _LETTER: r"\p{L}+", _NUMBER: r"\p{N}+"}


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE tokens and merge rules.

    Attributes:
        tokens: token bytes, indexed by token ID.
        merges: maps a pair of adjacent token IDs to the merge rank and merged token ID.
        specials: special tokens, each encoded as a single ID wherever it occurs in a text.
        classes: character class of each code point: whitespace, letter, number or other.
    """

    tokens: list[bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    specials: dict[str, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver. Its truncation and padding settings are ignored.
        Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file or set TOKENIZER_DIR")
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path.name} is not a plain byte-level BPE tokenizer")

        ids = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_tokens = {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        bytes_by_id = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        rules = (
            r.split(" ") if isinstance(r, str) else r for r in spec["model"]["merges"]
        )
        merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(rules)
        }
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return cls(tokens, merges, special_tokens, _character_classes())

    @cached_property
    def byte_ids(self) -> list[int]:
        """Single-byte token IDs, indexed by byte value."""
        ids = {
            token[0]: token_id
            for token_id, token in enumerate(self.tokens)
            if len(token) == 1
        }
        return [ids[byte] for byte in range(256)]

    def split_specials(self, text: str) -> list[tuple[str, str]]:
        """Split text into pairs of ordinary text and the following special token (empty if none)."""
        if not any(special in text for special in self.specials):
            return [(text, "")]
        longest_first = sorted(self.specials, key=len, reverse=True)
        parts = re.split(f"({'|'.join(map(re.escape, longest_first))})", text)
        return list(zip(parts[::2], [*parts[1::2], ""]))


class PreTokenizedTexts:
    """A batch of texts split into pre-tokens (pieces), whose boundaries no token crosses.

    Each special token is a single piece.

    Attributes:
        text: the concatenated input texts.
        spaces: boolean mask of the whitespace characters in ``text``.
        starts: start offset of each piece in ``text``, followed by the end offset of the last.
        offsets: the pieces of text ``n`` are in the range ``offsets[n]:offsets[n + 1]``.
        distinct, places: dictionary encoding of the pieces: distinct byte strings and indices.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[str]) -> None:
        parts = [
            p
            for text in texts
            for pair in vocabulary.split_specials(text)
            for p in pair
        ]
        part_offsets = lengths_to_offsets([len(part) for part in parts])
        self.text = "".join(texts)
        codepoints = code_points(self.text)
        classes = vocabulary.classes[codepoints]
        self.spaces = classes == _SPACE

        is_boundary = _find_piece_boundaries(codepoints, classes, part_offsets)
        for start, end in zip(part_offsets[1::2], part_offsets[2::2]):
            is_boundary[start + 1 : end] = False
        self.starts = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) for text in texts])
        )

        data = np.frombuffer(f"{self.text} ".encode(), np.uint8)
        is_boundary_byte = (data & 0xC0) != 0x80
        is_boundary_byte[is_boundary_byte] = is_boundary
        buffers = [
            None,
            pa.py_buffer(np.flatnonzero(is_boundary_byte)),
            pa.py_buffer(data),
        ]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)
        encoded = pieces.dictionary_encode()
        self.distinct = encoded.dictionary
        self.places = np.asarray(encoded.indices)


def _find_piece_boundaries(
    codepoints: np.ndarray, classes: np.ndarray, part_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of piece starts and the final end. Pieces never cross ``part_offsets``."""
    is_part_boundary = np.zeros(len(codepoints) + 1, bool)
    is_part_boundary[part_offsets] = True
    is_boundary = is_part_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, attach it to the next run.
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_part_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] &= ~(is_last_space & (codepoints[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (codepoints == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_part_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True
    return is_boundary


@cache
def _character_classes() -> np.ndarray:
    """Classify code points using ``tokenizers``, whose Unicode version may differ from Python's."""
    # Higher planes contain no letters, numbers or whitespace. Surrogates are not valid characters.
    characters = re.sub("[\ud800-\udfff]", "?", "".join(map(chr, range(0x40000))))
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        for _, (start, end) in splitter.pre_tokenize_str(characters):
            classes[start:end] = class_id
    return classes


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            added[flag] for added in spec["added_tokens"] for flag in unsupported_flags
        )
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map the characters used in the tokenizer file back to byte values.

    Visible Latin-1 bytes are stored as themselves, and the n-th remaining byte as U+0100 + n.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(remapped)
    }
