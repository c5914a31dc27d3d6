"""Byte-level BPE token ids from a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

#: How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same cuts for texts without two white-space characters in a row; a pattern without look-ahead runs faster.
SINGLE_SPACED_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file's bytes; by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def token_ids(ranks: bytes) -> Callable[[str], bytes]:
    """A function from a whole text to its ids, four little-endian bytes each.

    Strings that look like special tokens are ordinary text.  Each Python
    worker builds the tables once.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    general, single = (tiktoken.Encoding("byte_pairs", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
                       for pattern in (SPLIT_PATTERN, SINGLE_SPACED_PATTERN))
    double_space = re.compile(r"\s\s").search

    def ids(text: str) -> bytes:
        encoding = general if double_space(text) else single
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()

    return ids
