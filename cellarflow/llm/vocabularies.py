"""Public byte-level vocabularies, loaded once in each Python worker."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a .tiktoken rank file; END_OF_TEXT takes the first free id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a whole text; END_OF_TEXT inside it is one token."""
    return encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)


@lru_cache(maxsize=4)
def _token_bytes(path: str) -> list[bytes]:
    encoding = load_ranks(path)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


@lru_cache(maxsize=4)
def partial_character_ids(path: str) -> np.ndarray:
    """By id, whether a token holds only part of a character, so that the text fell back to bytes."""
    return np.array([token.decode("utf-8", "ignore").encode() != token for token in _token_bytes(path)])


@lru_cache(maxsize=4)
def sentence_end_ids(path: str) -> np.ndarray:
    """By id, whether a token holds a full stop, question or exclamation mark, or a line break."""
    return np.array([any(mark in token for mark in (b".", b"?", b"!", b"\n")) for token in _token_bytes(path)])
