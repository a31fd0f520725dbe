"""Token ids of a byte-level BPE tokenizer file, by a faster encoder that gives the same ids."""

from __future__ import annotations

import json

import tiktoken

# How the vocabulary's pre-tokenizer splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Tokenizer files write printable bytes as themselves and the others as characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Encodes text as the ``tokenizers`` library does with the same file, without added tokens.

    It needs a vocabulary whose ids follow the merge order, and says so if the file has another one.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        for rank, merge in enumerate(spec["model"]["merges"]):
            if vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] != 256 + rank:
                raise ValueError(f"{path}: ids don't follow the merge order")
        to_byte = _byte_of_character()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items()}
        self.tokens = {i: token for token, i in ranks.items()}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all")

    def ordinary_ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of many texts, in which the strings of special tokens are plain text."""
        return [self._encoding.encode_ordinary(text) for text in texts]
