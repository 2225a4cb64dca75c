"""Token counting with a pretrained vocabulary: ``.json`` for tokenizers, ``.model`` for sentencepiece."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
# Matches a word with its leading whitespace. Python treats 0x1C-0x1F as whitespace, but tokenizers does not.
_WORD_PATTERN = re.compile(r"\s*[\S\x1c-\x1f]+|\s+")
_REMEMBERED_WORDS = 2**19
_WORD_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so executors need no local copy."""

    library: str
    content: bytes

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 digest of the library name, library version and file contents."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens without adding special tokens, truncating or padding."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _encodes_words_independently(tokenizer):
            return _CachedTokenCounter(tokenizer)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


class _CachedTokenCounter:
    """Sums per-word token counts, calling the tokenizer only for words missing from a bounded cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        words = _WORD_PATTERN.findall(text)
        return sum(
            self._count(words[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )

    def _count(self, words: list[str]) -> int:
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        uncached_words = list(set(words).difference(self._known))
        self._known.update(dict.fromkeys(uncached_words, 0))
        for index in self._tokenizer.encode(
            uncached_words, is_pretokenized=True, add_special_tokens=False
        ).word_ids:
            self._known[uncached_words[index]] += 1
        return sum(map(self._known.__getitem__, words))


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check that no token or pre-tokenization rule can span a word and its trailing whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or re.search(r"\s", token.content) for token in added_tokens
        )
    )
