"""Exact tokenization that encodes each distinct word once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Words remembered per Python worker; others are encoded again, so results don't depend on it.
CACHE_WORDS = 500_000
# New words encoded as one text.
JOINED = 200
# Marks that part from a letter before them.
_MARKS = ".,;:!?#$%&*()"
# Lower case of these depends on the library.
_OWN_CASE = "\u03a3\u0130"
# White space that may join neighbouring spaces into one token, or that libraries class differently.
_ODD_SPACE = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
_RUNS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def has_odd_space(text: str) -> bool:
    """Whether a text has white space other than spaces and line feeds, so that it must be encoded whole."""
    return any(c in text for c in _ODD_SPACE)


class WordEncoder:
    """Gives the same ids as encoding a whole text with the tokenizer file.

    Both supported kinds of vocabulary (byte-level with the space before a word, and words with white
    space dropped) never join the end of a word with the white space after it.  A text may therefore
    be cut there and each piece encoded by itself.  Texts with unusual white space are encoded whole.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, remembered: int = CACHE_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.drops_space = not self._whole([" "])[0]
        self.cache: dict[str, bytes] = {}
        self.remembered = remembered
        # The tokens that begin a word after a space (which vocabularies write as a letter), or end a word.
        space = self.tokenizer.id_to_token(self.tokenizer.encode(" ", add_special_tokens=False).ids[0]) if not self.drops_space else ""
        self.edges = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.edges[[i for t, i in self.tokenizer.get_vocab().items() if (t.endswith("</w>") if self.drops_space else t.startswith(space))]] = True

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each word.  Words of letters are encoded many at a time, which takes the library a third less
        work, and told apart by the tokens at their edges."""
        plain = [w for w in words if (w.isalpha() if self.drops_space else w[:1] == " " and w[1:].isalpha())]
        others = list(set(words).difference(plain))
        groups = [plain[k:k + JOINED] for k in range(0, len(plain), JOINED)]
        for group, ids in zip(groups, self._whole([(" " if self.drops_space else "").join(g) for g in groups])):
            edges = 4 * np.flatnonzero(self.edges[np.frombuffer(ids, np.uint32)])
            if len(edges) != len(group):
                others += group
                continue
            cuts = [0, *(edges + 4).tolist()] if self.drops_space else [*edges.tolist(), len(ids)]
            yield from zip(group, [ids[a:b] for a, b in zip(cuts, cuts[1:])])
        yield from zip(others, self._whole(others))

    def _pieces(self, text: str) -> list[str]:
        if has_odd_space(text):
            return [text]
        if self.drops_space:
            if not any(c in text for c in _OWN_CASE):
                text = text.lower()
            return text.replace("\n", " ").split(" ")
        if "  " in text:
            return _RUNS.findall(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]

    def _add(self, words: set[str]) -> None:
        """Encodes new words; marks after a letter are tokens of their own, so word and marks are looked up apart."""
        cache, stems = self.cache, {}
        for w in words:
            if w[-1:] in _MARKS:
                stem = w.rstrip(_MARKS)
                if stem[-1:].isalpha() and stem[-1] < "\u0130":  # others may end in an accent of its own
                    stems[w] = stem
        parts = words.difference(stems)
        parts.update(stems.values(), [w[len(stem):] for w, stem in stems.items()])
        fresh = list(parts.difference(cache))
        cache.update(self._words(fresh))
        cache.update([(w, cache[stem] + cache[w[len(stem):]]) for w, stem in stems.items()])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text; a null text has none."""
        pieces = [self._pieces(t or "") for t in texts]
        words: set[str] = set()
        for p in pieces:
            words.update(p)
        kept = len(self.cache)
        self._add(words.difference(self.cache))
        get = self.cache.__getitem__
        out = [b"".join(map(get, p)) for p in pieces]
        if len(self.cache) > self.remembered:  # forget the newest: the earliest words are the frequent ones
            for w in list(self.cache)[max(kept, self.remembered):]:
                del self.cache[w]
        return out


@lru_cache(4)
def encoder(path: str, remembered: int = CACHE_WORDS) -> WordEncoder:
    """One encoder per worker process and vocabulary, which remembers so many words."""
    return WordEncoder(path, remembered)
