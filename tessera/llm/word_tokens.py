"""Tokenise long texts word by word, remembering the ids of words seen before."""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

#: Words remembered by a task; beyond that it starts anew.
REMEMBERED = 500_000
BLOCK = 1 << 20
_ENDINGS = ".,;:!?|%$&*#"


def text_blocks(text: str) -> Iterator[str]:
    """The text in pieces of about a million characters, cut at spaces."""
    start = 0
    while len(text) - start > BLOCK:
        end = text.find(" ", start + BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end
    yield text[start:]


class WordTokens(dict):
    """Token ids, as packed 32-bit integers, of words of a tokenizer that drops white space.

    Such a tokenizer never joins what a space or line break separates, and
    splits letters and digits from the punctuation after them. So a text's ids
    are those of its words, and a word's are those of its stem and its ending.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_ENDINGS)
        if stem != word and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isascii() and word.isalpha():
            ids = array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        # The tokenizer lowers letter by letter; Python's rule for a final sigma looks at the word.
        lower = text.replace("Σ", "σ").lower()
        return b"".join([self[word] for block in text_blocks(lower) for word in block.replace("\n", " ").split(" ")])


@functools.cache
def word_tokens(path: str) -> WordTokens:
    """The words of the lower-casing tokenizer at ``path``, kept by each Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordTokens(tokenizer)
