"""Token ids of texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass

import numpy as np

END_OF_TEXT = {"<|endoftext|>": 50_256}

# The vocabulary's own split of a text into pieces that are merged separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A run of white space that is too long for that pattern.  All of it but the last character,
# which goes with what follows, is one piece.
LONG_BLANK = re.compile("[\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _encode_long(text: str, encode, piece) -> list[int]:
    """``encode(text)`` where long runs of white space are handed to ``piece``."""
    ids, start = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encode(text[start : run.start()]) + piece(text[run.start() : end].encode())
        start = end
    return ids + encode(text[start:])


@dataclass
class Vocabulary:
    """The merge ranks of a vocabulary file, read once and sent with the tasks (under 1 MB)."""

    ranks: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Vocabulary:
        """``byte_bpe_50k.tiktoken`` in ``folder``, by default the one that TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
            return cls(file.read())

    def encoder(self, markers: bool = False):
        """A function from a text to its ids.

        With ``markers``, an end-of-text marker inside a text is its own id, as
        in the vocabulary's tokenizer file; otherwise it is plain text.
        """
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        encode = (lambda text: encoding.encode(text, allowed_special="all")) if markers else encoding.encode_ordinary
        return lambda text: np.array(_encode_long(text or "", encode, encoding._encode_single_piece), np.uint32)
