"""Fast, exact encoding of whole texts with a stored tokenizer."""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricelake.llm.words import Words, slices

# Encoded words kept per Python worker; beyond that the memory starts afresh.
WORDS_KEPT = 1_000_000


_NO_PIECE = "\0"


class _Letters(dict):
    """What a letter, by its code, becomes in a piece; ``_NO_PIECE`` if it isn't one piece."""

    def __init__(self, split: Callable[[str], list[str]]):
        self.split = split

    def __missing__(self, code: int) -> str:
        pieces = self.split(chr(code))
        self[code] = pieces[0] if len(pieces) == 1 and pieces[0] else _NO_PIECE
        return self[code]


class TextEncoder:
    """Token ids of texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Where the tokenizer drops white space, a word's ids do not depend on its
    neighbours: each distinct word is encoded once, and texts are put together
    from the ids of their words.  Other tokenizers, and texts that spell a
    special token, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[int, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        self.letters = _Letters(self._split)
        parts = ["It's", "a1,b!", "Éx", "ab.,"]
        alone = [self._whole(p).tolist() for p in parts]
        joined = self._whole(" \n".join(parts)).tolist()
        self.by_word = joined == sum(alone, []) == self._whole("\n" + "  ".join(parts) + "\t").tolist()
        # Whether a run of letters is one piece, and punctuation after it another.
        self.plain = self.by_word and all(
            len(self._split(w)) == n for w, n in (("aBcÉñxyz", 1), ("ab.", 2), ("ab,", 2), ("É.,!?", 2)))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _split(self, word: str) -> list[str]:
        t = self.tokenizer
        if t.pre_tokenizer is None:
            return []
        return [p for p, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(word) if t.normalizer else word)]

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()
        return ids

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self._piece, self._split(text)))

    def _word(self, word: str) -> bytes:
        """Ids of a word as native unsigned 32-bit integers."""
        if self.plain:
            core = word.rstrip(".,!?")
            if core.isalpha() and (core.isascii() or unicodedata.is_normalized("NFC", core)):
                # A run of letters is the piece that its letters make in turn.
                piece = core.translate(self.letters)
                if _NO_PIECE not in piece:
                    ids, tail = self._piece(piece), word[len(core) :]
                    if not tail:
                        return ids
                    if tail not in self.tails:
                        self.tails[tail] = self._pieces(tail)
                    return ids + self.tails[tail]
        return self._pieces(word)

    def _by_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = Words(texts)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        known, ids = self.words, []
        for key, at in zip(distinct.tolist(), first.tolist()):
            found = known.get(key)
            if found is None:
                found = known[key] = self._word(words[at])
            ids.append(found)
        if len(known) > WORDS_KEPT:
            self.words, self.pieces, self.tails = {}, {}, {}
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        from_ = (np.cumsum(lengths) - lengths)[which]
        each = lengths[which]
        ends = np.cumsum(each)
        tokens = flat[np.arange(each.sum()) + np.repeat(from_ - (ends - each), each)]
        cuts = np.r_[0, ends][np.cumsum(words.counts)]
        return iter(np.split(tokens, cuts[:-1]))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; none for null."""
        for part in slices(texts):
            special = [any(s in t for s in self.special) for t in part.fill_null("").to_pylist()]
            if self.by_word and not any(special):
                yield from self._by_words(part)
            elif self.by_word and len(part) > 1:
                for i in range(len(part)):
                    yield from self.encode(part.slice(i, 1))
            else:
                yield from (self._whole(t or "") for t in part.to_pylist())


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    return TextEncoder(path)
