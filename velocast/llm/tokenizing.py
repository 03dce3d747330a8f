"""Tokenizer files on executors, and the text that can be tokenised word by word."""

from __future__ import annotations

import os
import re
from functools import lru_cache

#: Words that a Python worker remembers; when full, it starts afresh.
MEMORY = 800_000

#: White space on which the tokenizers' own patterns and Python may disagree, and its neighbours.
_RARE = [0x0B, 0x0C, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_RARE_SPACE = re.compile("[" + "".join(map(chr, _RARE)) + "]")


def has_rare_space(text: str) -> bool:
    return _RARE_SPACE.search(text) is not None


def tokenizer_json(path: str | None, name: str) -> str:
    """The tokenizer file's content, read where the job starts and sent along with it.

    Without ``path``, the file ``name`` in the folder that TOKENIZER_DIR gives is taken.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def load_tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


class WordMemory(dict):
    """What the tokenizer gave for each word so far, bounded to ``MEMORY`` words."""

    def learn(self, words: set, encode) -> None:
        if len(self) > MEMORY:
            self.clear()
        new = [w for w in words if w not in self]
        self.update(zip(new, encode(new), strict=True))


@lru_cache(maxsize=4)
def word_memory(content: str, use: str) -> WordMemory:
    """The memory that all tasks of a Python worker share for one tokenizer and ``use``."""
    return WordMemory()
