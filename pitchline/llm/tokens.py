"""Token ids of whole texts, with a cache of word ids for word-based tokenizers."""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import category, is_normalized

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: The id that ends each document.
END_ID = 1
#: Split pattern of tokenizers that lower-case the text and drop white space; no match spans two words.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Punctuation that ends a match wherever a letter or digit comes before it.
CLOSING = b".,!?;:*#$%&"
#: Words that a worker keeps, which bounds its memory; the first ones seen include the frequent ones.
CACHED_WORDS = 400_000


class _WordIds(dict):
    """Ids of lower-case words as little-endian 32-bit integers, worked out once each."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False)

    def _normal(self, word: bytes) -> str:
        """The word as the tokenizer splits it; some letters become two characters there, of which the last is none."""
        text = word.decode("utf-8", "replace")
        return text if text.isascii() else self.tokenizer.normalizer.normalize_str(text)

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(CLOSING)
        if len(core) < len(word) and category(self._normal(core)[-1:] or " ")[0] in "LN":
            ids = self[core] + self[word[len(core) :]]
        else:
            text = word.decode("utf-8", "replace")
            if word.isalpha():
                found = [t.id for t in self.model.tokenize(text)]
            elif text.isalpha() and text.islower() and is_normalized("NFC", text):  # a match by itself
                found = [t.id for t in self.model.tokenize(self.letters.pre_tokenize_str(text)[0][0])]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Encodes UTF-8 texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = _WordIds(self.tokenizer) if self._takes_words() else None

    def _takes_words(self) -> bool:
        import json

        parts = json.loads(self.tokenizer.to_str())
        lowered = "Lowercase" in str(parts.get("normalizer"))
        return lowered and f"{{'Regex': {WORD_SPLIT!r}}}" in str(parts.get("pre_tokenizer"))

    def encode(self, text: bytes) -> bytes:
        """The ids of ``text`` and the end id, as little-endian unsigned 32-bit integers."""
        end = END_ID.to_bytes(4, "little")
        if self.words is None or b"<|" in text:  # special tokens are matched before letters change case
            ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes() + end
        return b"".join(map(self.words.__getitem__, text.lower().split())) + end


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and tokenizer file."""
    return Encoder(path)


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-based tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
