"""Token ids of whole texts for tokenizers that treat blank-separated words independently."""

from __future__ import annotations

import os
from struct import pack

import numpy as np
from tokenizers import Tokenizer

from tripflow.llm.words import Words, lower_letters, running_hash, span_hash, word_bounds

# Words remembered per task.  When so many are new, those not met since the last time are forgotten.
REMEMBERED = 250_000
# Words of letters alone that are encoded in one call; each ends with a token that ends a word.
TOGETHER = 2000
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b".,!?")] = True
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of a-z and of the letters from U+00C0 to U+00FF."""
    found = _LETTER[data] | (data == 0xC3)
    found[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return found


def _words_and_marks(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words; a last mark of ``.,!?`` that follows a letter is a word of its own."""
    start, end, doc = word_bounds(data, offsets)
    cut = (end - start > 1) & _CLOSING[data[end - 1]] & _LETTER[data[end - 2]]
    at = np.flatnonzero(cut)
    start = np.insert(start, at + 1, end[at] - 1)
    end = np.insert(end - cut, at + 1, end[at])
    doc = np.insert(doc, at + 1, doc[at])
    return Words(data, offsets, start, end, doc, span_hash(running_hash(data), start, end))


class WordTokens:
    """Encodes each distinct word once and copies its ids to all its places.

    Gives the ids of encoding the whole text, for a tokenizer that folds case,
    drops white space, and joins neither characters across it nor letters with
    closing marks.
    """

    def __init__(self, tokenizer_file: str):
        # Spark already gives every core a task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.word_end[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, bounds of each text), with ``end_id`` after every text."""
        # Names of special tokens hold "<|" and are told apart by case.
        words = _words_and_marks(data if b"<|" in data.tobytes() else lower_letters(data), offsets)
        distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        own = list(map(self.known.get, keys))
        new = []
        for k in [k for k, ids in enumerate(own) if ids is None]:
            if (ids := self.older.get(keys[k])) is None:
                new.append(k)
            else:
                own[k] = self.known[keys[k]] = ids
        if new:
            for k, ids in zip(new, self._encode_words(words, first[new]), strict=True):
                own[k] = self.known[keys[k]] = ids
        flat = np.append(np.frombuffer(b"".join(own), "<u4"), np.uint32(end_id))
        size = np.fromiter(map(len, own), np.int64, len(own)) // 4
        begin = np.cumsum(size) - size
        # The end id is one more word after the last word of every text.
        docs = len(offsets) - 1
        after = np.cumsum(words.counts())
        size = np.insert(size[inverse], after, 1)
        begin = np.insert(begin[inverse], after, len(flat) - 1)
        ends = np.cumsum(size)
        ids = flat[np.repeat(begin - (ends - size), size) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends[after + np.arange(docs)]])

    def _encode_words(self, words: Words, at: np.ndarray) -> list[bytes]:
        """Ids of the words at these places: those of letters alone many at a time, the others one by one."""
        raw = words.data.tobytes()
        start, end = words.start[at], words.end[at]
        other = np.concatenate([[0], np.cumsum(~_letters(words.data))])
        plain = other[end] == other[start]
        text = [raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        found = [b""] * len(text)
        together = np.flatnonzero(plain).tolist()
        for first in range(0, len(together), TOGETHER):
            part = together[first : first + TOGETHER]
            joined = b" ".join([text[k] for k in part]).decode("utf-8", "replace")
            ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, "<u4")
            ends = (4 * (np.flatnonzero(self.word_end[ids]) + 1)).tolist()
            encoded = ids.tobytes()
            for k, a, b in zip(part, [0, *ends[:-1]], ends, strict=True):
                found[k] = encoded[a:b]
        rest = np.flatnonzero(~plain).tolist()
        others = [text[k].decode("utf-8", "replace") for k in rest]
        for k, one in zip(rest, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            ids = one.ids
            found[k] = pack(f"<{len(ids)}I", *ids)
        return found
