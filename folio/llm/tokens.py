"""Token ids of byte-level BPE vocabularies given as ``tokenizers`` files."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: So many white space characters in a row are more than the fast way of splitting is given.
LONG_SPACE = 50_000


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such files: itself, or one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids (uint32), as the ``tokenizers`` library gives them.

    A vocabulary whose ids follow the order of its merges is run by ``tiktoken``, which
    gives the same ids several times faster; any other is run by ``tokenizers`` itself, as are
    texts with a very long run of white space, which ``tiktoken`` cannot split.
    """
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    vocabulary, special = model["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    slow = Tokenizer.from_file(path)

    def exact(text: str) -> np.ndarray:
        return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    by_rank = [vocabulary.get(m) for m in merged] == list(range(256, 256 + len(merged)))
    if by_rank and spec["normalizer"] is None and before.get("type") == "ByteLevel" and before.get("use_regex") and not before["add_prefix_space"]:
        import tiktoken

        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
                return exact(text)
            if any(s in text for s in special):
                return np.array(fast.encode(text, allowed_special="all"), np.uint32)
            return np.array(fast.encode_ordinary(text), np.uint32)

        return encode
    return exact
