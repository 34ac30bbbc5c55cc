"""Cut tokenised documents into pieces that fit a sequence.

A document is its token ids followed by one separator id. A document longer than a sequence is cut into
pieces as long as a sequence; what is left over comes first, so that only the first piece may be shorter.
Nothing is dropped: the pieces of a document, in order, are the document.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import tiktoken

from haulage.llm.byte_bpe import codec

#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SEQUENCE_TOKENS = 2048
SEPARATOR = 0

#: Text that one packing group takes, in bytes. A group wastes at most one sequence or so, out of more than a thousand.
GROUP_BYTES = 8_000_000


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=codec(path).ranks,
                             special_tokens={})


def document_ids(text: str | None, path: str) -> np.ndarray:
    """Token ids of a text with the separator behind them; a null text has only the separator."""
    return np.append(np.array(tokenizer(path).encode_ordinary(text or ""), np.uint32), np.uint32(SEPARATOR))


def cuts(length: int, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document of ``length`` tokens."""
    first = length % size or size
    if length <= size:
        return [(0, length)]
    return [(0, first)] + [(start, size) for start in range(first, length, size)]
