"""Encode text to token ids on executors using a ``tokenizers`` definition file."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

DEFAULT_FILE = "byte_bpe_50k.json"

# Split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_STRIDE = 4096

Encoder = Callable[[str], np.ndarray]


class TokenizerFile:
    """A tokenizer definition that is read once on the driver and serialized with the tasks.

    ``path`` defaults to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory. ``version`` combines the file
    name with a content hash, so counts from different vocabularies never share a version.
    """

    def __init__(self, path: str | os.PathLike[str] | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        self._definition = path.read_bytes()
        self.version = f"{path.stem}@{hashlib.sha256(self._definition).hexdigest()[:8]}"
        self._byte_pairs = _to_tiktoken_vocabulary(json.loads(self._definition))

    def encoder(self) -> Encoder:
        """Return a function that encodes text to the same ids as ``tokenizers`` with ``add_special_tokens=False``.

        Plain byte-level BPE uses tiktoken, which produces the same ids several times faster.
        """
        fallback_tokenizer = None
        fast_encoding = self._byte_pairs and tiktoken.Encoding(
            self.version, pat_str=_BYTE_LEVEL_SPLIT, **self._byte_pairs
        )

        def encode(text: str) -> np.ndarray:
            nonlocal fallback_tokenizer
            if text and fast_encoding and not _has_long_whitespace_run(text):
                return fast_encoding.encode_to_numpy(text, allowed_special="all")
            fallback_tokenizer = fallback_tokenizer or tokenizers.Tokenizer.from_buffer(
                self._definition
            )
            fallback_tokenizer.no_truncation()
            fallback_tokenizer.no_padding()
            return np.array(
                fallback_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

        return encode


def _has_long_whitespace_run(text: str) -> bool:
    """Return whether the text may contain a whitespace run that would overflow the stack in tiktoken's splitter."""
    starts = range(0, len(text) - _WHITESPACE_STRIDE, _WHITESPACE_STRIDE)
    return any(text[start : start + _WHITESPACE_STRIDE].isspace() for start in starts)


def _to_tiktoken_vocabulary(definition: dict) -> dict | None:
    """Convert a plain byte-level BPE vocabulary with ids in merge order to tiktoken format; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None

    # Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
    non_printable_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(non_printable_bytes, start=256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    }
    return {
        "mergeable_ranks": ranks,
        "special_tokens": {token["content"]: token["id"] for token in added_tokens},
    }
