"""Token ids of whole texts, tokenizing each distinct word of a batch once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrow_text import codes, row_starts, words

CACHED_WORDS = 1_000_000  # words a task remembers between batches


class WordTokenizer:
    """Encodes with a tokenizer whose pre-tokenizer drops white space, so words never influence each other."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def encode_words(self, found: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers."""
        new = [w for w in found if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, found
        ids = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        for w, e in zip(new, ids, strict=True):
            self.known[w] = np.array(e.ids, dtype="<u4").tobytes()
        return [self.known[w] for w in found]

    def encode(self, array: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each closed by ``end``, and the offsets of the texts in them."""
        n = len(array)
        found, row = words(array)
        code, distinct = codes(found)
        marked = pc.match_substring(distinct, "<|")  # control strings are told from text by their case
        folded, kept = codes(pc.if_else(marked, distinct, pc.ascii_lower(distinct)))
        pieces = self.encode_words(kept.to_pylist())
        size = np.array([len(p) // 4 for p in pieces], dtype=np.int64)
        flat = np.frombuffer(b"".join(pieces), dtype="<u4")
        first = np.cumsum(size) - size
        code = folded[code] if len(code) else code
        lengths = size[code]
        before = np.zeros(len(code) + 1, dtype=np.int64)
        np.cumsum(lengths, out=before[1:])
        source = np.repeat(first[code] - before[:-1], lengths) + np.arange(before[-1])
        starts = before[row_starts(row, n)]
        ids = np.insert(flat[source], starts[1:], end) if n else flat[:0]
        return ids.astype("<u4", copy=False), starts + np.arange(n + 1)
