"""Token ids of whole texts under a byte-level BPE vocabulary file.

The ids are those of ``tokenizers`` with the same file.  The merge loop itself
runs in ``tiktoken``, which reads the same vocabulary as ranks and is several
times faster.  Two kinds of text go through ``tokenizers``: those that spell one of the
file's special tokens, which gets its single id, and those that hold runs of white space
too long for the other library to split.
"""

from __future__ import annotations

import functools
import json
import os
import re
from contextlib import suppress

import numpy as np

DOCUMENT_END = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-ins that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Turns a text into its ids, followed by the id that ends a document."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        special = {token.content for token in self.whole.get_added_tokens_decoder().values()}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.ranked = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")
        self.type = np.dtype("<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        ids = None
        if not self.special.search(text):
            with suppress(ValueError):  # over about a million spaces in a row
                ids = self.ranked.encode_to_numpy(text, disallowed_special=())
        if ids is None:
            ids = self.whole.encode(text, add_special_tokens=False).ids
        return np.append(np.asarray(ids, self.type), self.type.type(DOCUMENT_END))


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each vocabulary and Python worker."""
    return TextEncoder(path)
