"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes texts to the ids that ``tokenizers`` gives for the same file.

    Texts within Latin-1 go through ``tiktoken`` with the file's own vocabulary,
    which gives the same ids several times faster. For other scripts the two
    libraries may follow different versions of Unicode, so ``tokenizers`` itself
    encodes those texts, and also those with runs too long for ``tiktoken``. A special token's string in a text becomes its id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"] if t["special"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.exact = Tokenizer.from_file(path)

    def encode(self, text: str) -> np.ndarray:
        try:
            text.encode("latin-1")
            named = {s for s in self.special if s in text}
            return self.fast.encode_to_numpy(text, allowed_special=named, disallowed_special=())
        except ValueError:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def token_encoder(path: str) -> TokenEncoder:
    """The encoder for a file, loaded once in each Python process."""
    return TokenEncoder(path)


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of such a vocabulary stands for: printable ones themselves, the others from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
