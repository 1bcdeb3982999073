"""Encoding whole texts with a tokenizer file."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Characters that Python takes for white space and tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORDS = re.compile(r"\s*\S+|\s+")
# How byte-level tokenizers of this family split a text before they merge its bytes.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def split_words(text: str) -> list[str]:
    """Parts of ``text`` that can be encoded on their own; joined they are the text.

    Each part but the first starts with the white space before its word. Tokenizers that
    split texts into words first never join a word to the white space after it, so the
    ids of the parts, one after the other, are the ids of the text.
    """
    if any(c in text for c in _SEPARATORS):
        return [text]
    return _WORDS.findall(text)


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow from 256 on.
    """
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit numbers, without added special tokens.

    For byte-level BPE files. The ids are those of the file's own library; merging runs in
    tiktoken, on the file's vocabulary, in a fifth of the time.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self.path = tokenizer_path
        tokenizer = load_tokenizer(tokenizer_path)
        byte_of = _byte_of_letter()
        added = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        ranks = {
            bytes(map(byte_of.__getitem__, token)): number
            for token, number in tokenizer.get_vocab(with_added_tokens=False).items()
            if token not in added
        }
        self.encoding = tiktoken.Encoding(
            os.path.basename(tokenizer_path), pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=added
        )

    def encode(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for tiktoken to split
            ids = np.array(load_tokenizer(self.path).encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


def load_tokenizer(tokenizer_path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
    return Tokenizer.from_file(tokenizer_path)


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file, which every worker must be able to open."""
    return TextEncoder(tokenizer_path)


def vocabulary_size(tokenizer_path: str) -> int:
    """One more than the largest id of a tokenizer file."""
    return max(load_tokenizer(tokenizer_path).get_vocab().values(), default=-1) + 1
