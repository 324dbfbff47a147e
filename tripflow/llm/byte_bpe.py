"""Byte-level BPE encoding and decoding of whole texts, with boundaries found by a scan instead of a pattern.

A split pattern cuts a text into pieces, each of which is merged on its own::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Here every code point gets a symbol from its class and its next few neighbours.
A small automaton over these symbols tells where pieces begin.  Each symbol is a
function from states to states, and functions compose associatively.  All
prefixes of a text are therefore composed side by side, block by block.

Pieces are slices of the text.  Each distinct piece is merged once and then
copied to all its places.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from tripflow.llm.words import CHUNK_BYTES, chunks, running_hash, span_hash

# Pieces remembered per task.  When so many are new, those not met since the last time are forgotten.
REMEMBERED = 250_000
# Code points that a boundary may depend on, in bytes, with some to spare.
LOOK_AHEAD = 32
LETTER, NUMBER, OTHER, BLANK = range(4)

# What is open after a code point: nothing, a run of one class, a space that
# joins the next run, a run of blanks, or a contraction with letters to come.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACE, BLANKS, TWO_LEFT, ONE_LEFT = range(8)
# Symbols beyond the classes: apostrophes that may open a contraction of one or
# two letters, and the last blank before another character (a space or not).
SHORT, LONG, LAST_SPACE, LAST_BLANK = range(4, 8)
SYMBOLS = 8


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece begins) for every symbol and state before it."""
    after = np.zeros((SYMBOLS, 8), np.uint8)
    begins = np.ones((SYMBOLS, 8), bool)
    for symbol, opened, joins in [
        (LETTER, LETTERS, (LETTERS, SPACE)),
        (NUMBER, NUMBERS, (NUMBERS, SPACE)),
        (OTHER, OTHERS, (OTHERS, SPACE)),
        (BLANK, BLANKS, (BLANKS,)),
        (SHORT, ONE_LEFT, ()),
        (LONG, TWO_LEFT, ()),
        (LAST_SPACE, SPACE, ()),
        (LAST_BLANK, CLOSED, ()),
    ]:
        after[symbol] = opened
        begins[symbol, list(joins)] = False
    # Inside a run of other characters, or after a space, an apostrophe is one of them.
    for symbol in (SHORT, LONG):
        after[symbol, [OTHERS, SPACE]] = OTHERS
        begins[symbol, [OTHERS, SPACE]] = False
    after[LETTER, [TWO_LEFT, ONE_LEFT]] = ONE_LEFT, CLOSED
    begins[LETTER, [TWO_LEFT, ONE_LEFT]] = False
    return after, begins


AFTER, BEGINS = _transitions()


@cache
def state_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of symbols can have.

    Returns each function's table of states, the number of the function of each
    symbol (then of each symbol at the start of a text), and the number of every
    composition: ``compose[f, g]`` applies ``f`` first.
    """
    opening = [(int(row[CLOSED]),) * 8 for row in AFTER]
    symbols = [tuple(map(int, row)) for row in AFTER] + opening
    known = list(dict.fromkeys(symbols))
    number = {f: k for k, f in enumerate(known)}
    for f in known:  # grows while it is walked
        for g in symbols:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(known)
                known.append(both)
    compose = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.int64)
    return np.array(known, np.uint8), np.array([number[f] for f in symbols]), compose


def composed_prefixes(functions: np.ndarray) -> np.ndarray:
    """For every place, the composition of all functions up to it."""
    compose = state_functions()[2]
    width, n = len(compose), len(functions)
    if n <= 32:
        found = functions.copy()
        for k in range(1, n):
            found[k] = compose[found[k - 1], found[k]]
        return found
    size = int(n**0.5) + 1
    blocks = -(-n // size)
    # Blocks side by side: column k holds the k-th place of every block.
    table = np.resize(functions, blocks * size).reshape(blocks, size).T.copy()
    flat = compose.ravel()
    for k in range(1, size):
        table[k] = flat[table[k - 1] * width + table[k]]
    before = composed_prefixes(table[-1])[:-1]
    table[:, 1:] = flat[before * width + table[:, 1:]]
    return table.T.ravel()[:n]


@cache
def classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library's own tables have it.

    Unicode versions differ between libraries, so the table is read off the
    library: it gives back the characters of a class and drops the others.
    """
    points = np.delete(np.arange(0x110000, dtype="<u4"), np.s_[0xD800:0xE000]).tobytes().decode("utf-32-le")
    table = np.full(0x110000, OTHER, np.uint8)
    single = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        text = bytes(found.encode_ordinary(points)).decode()
        table[np.frombuffer(text.encode("utf-32-le"), "<u4")] = kind
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece of the texts ``data[offsets[k]:offsets[k + 1]]``."""
    if not len(data):
        return np.zeros(0, np.int64)
    byte = np.flatnonzero((data & 0xC0) != 0x80)
    point = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
    kind = classes()[point]
    first = np.zeros(len(point) + 3, bool)
    first[np.searchsorted(byte, offsets)] = True
    symbol = kind.copy()
    # A blank is the last of its run if another character of the same text follows.
    blank = np.append(kind == BLANK, True)
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1 : len(point) + 1])
    symbol[last] = np.where(point[last] == 32, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(point == 39)
    if len(quotes):
        following = np.append(point, [0, 0, 0])
        one = np.where(first[quotes + 1], 0, following[quotes + 1])
        two = np.where(first[quotes + 1] | first[quotes + 2], 0, following[quotes + 2])
        symbol[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a) << 21) + ord(b) for a, b in ("re", "ve", "ll")]
        symbol[quotes[np.isin((one.astype(np.int64) << 21) + two, pairs)]] = LONG
    states, numbers, _ = state_functions()
    opens = first[: len(point)]
    after = states[composed_prefixes(numbers[symbol + SYMBOLS * opens.astype(np.int64)]), CLOSED]
    before = np.append(np.uint8(CLOSED), after[:-1])
    return byte[BEGINS[symbol, before] | opens]


class BytePairs:
    """Vocabulary of a rank file: merges pieces, remembers them, and knows each token's bytes."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        texts = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            texts[rank] = token
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.size = np.array([len(t) for t in texts])
        self.start = np.cumsum(self.size) - self.size
        self.known: dict[int, np.ndarray] = {}
        self.older: dict[int, np.ndarray] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the pair of lowest rank is joined first, of equal ones the first."""
        ranks = self.ranks
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        # Parts are linked by their first bytes; a part that was joined to the one before it has no end.
        end = list(range(1, n + 1))
        previous = list(range(-1, n - 1))
        pairs = [(rank, k, k + 2) for k in range(n - 1) if (rank := ranks.get(piece[k : k + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, left, stop = heapq.heappop(pairs)
            middle = end[left]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[left], end[middle] = stop, 0
            if stop < n:
                previous[stop] = left
                far = end[stop]
                if (rank := ranks.get(piece[left:far])) is not None:
                    heapq.heappush(pairs, (rank, left, far))
            if left and (rank := ranks.get(piece[previous[left] : stop])) is not None:
                heapq.heappush(pairs, (rank, previous[left], stop))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : end[at]]])
            at = end[at]
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the bounds of each text in them."""
        if len(offsets) == 2 and len(data) > 2 * CHUNK_BYTES:
            ids = np.concatenate(list(self._encode_long(data)))
            return ids, np.array([0, len(ids)])
        starts = piece_starts(data, offsets)
        ids, ends = self._encode_pieces(data, starts, len(data))
        return ids, np.append(0, ends)[np.searchsorted(starts, offsets)]

    def _encode_long(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Ids of one very long text, from one piece's start to another's at a time."""
        at, width = 0, CHUNK_BYTES
        while at < len(data):
            stop = min(at + width, len(data))
            while stop < len(data) and data[stop] & 0xC0 == 0x80:
                stop += 1
            part = data[at:stop]
            starts = piece_starts(part, np.array([0, len(part)]))
            if stop < len(data):
                # The last pieces may go on beyond this part.
                starts = starts[starts < len(part) - LOOK_AHEAD]
                if len(starts) < 2:
                    width *= 2
                    continue
                starts, part = starts[:-1], part[: starts[-1]]
            yield self._encode_pieces(part, starts, len(part))[0]
            at, width = at + len(part), CHUNK_BYTES

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive pieces, and where each piece's ids end."""
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        ends = np.append(starts[1:], stop)
        distinct, sample, inverse = np.unique(
            span_hash(running_hash(data), starts, ends), return_index=True, return_inverse=True
        )
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        raw = data.tobytes()
        own = []
        for key, a, b in zip(distinct.tolist(), starts[sample].tolist(), ends[sample].tolist(), strict=True):
            ids = self.known.get(key)
            if ids is None:
                ids = self.older.get(key)
                if ids is None:
                    ids = np.array(self.merge(raw[a:b]), "<u4").tobytes()
                self.known[key] = ids
            own.append(ids)
        flat = np.frombuffer(b"".join(own), "<u4")
        size = np.fromiter(map(len, own), np.int64, len(own)) // 4
        begin = (np.cumsum(size) - size)[inverse]
        size = size[inverse]
        ends = np.cumsum(size)
        return flat[np.repeat(begin - (ends - size), size) + np.arange(ends[-1])], ends

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the tokens, and where each token's bytes end."""
        if len(ids) and ids.max() >= len(self.size):
            raise ValueError("a token is not in the vocabulary")
        size = self.size[ids]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.repeat(self.start[ids] - (ends - size), size) + np.arange(total)], ends


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Stretches of ``data`` as a binary column; ``bounds`` are in bytes."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_tokens`` and ``ids``, the ids as little-endian unsigned
    32-bit integers, the form in which training shards hold them.  Control
    strings in a text are ordinary text.  A null or empty text has no ids.
    Repeated rows are encoded each.  An empty table gives an empty result.
    Texts of any length are encoded in parts of bounded size, except that one
    piece (a run of blanks or letters) is merged as a whole.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(rank_file)
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                ids, bounds = pairs.encode(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(offsets) - 1),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        _binary(ids.astype("<u4"), 4 * bounds),
                    ],
                    ["doc_id", "n_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded`` added (replaced where it exists): the bytes that ``ids`` stand for.

    All other columns stay.  The bytes are not checked to be text, because a
    cut between tokens may split a character.  No ids give no bytes, and null
    ids give null.  An id beyond the vocabulary is an error.
    """
    names = [c for c in encoded.columns if c != "decoded"]
    position = names.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(rank_file)
        for batch in batches:
            column = batch.column(position)
            size = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
            bounds = np.append(0, np.cumsum(size, dtype=np.int64))
            first = 0
            while first < batch.num_rows:
                # About as many ids at a time as a run of texts gives.
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1)
                part = column.slice(first, last - first)
                ids = np.frombuffer(b"".join(v.as_buffer() for v in part if v.is_valid), "<u4")
                data, ends = pairs.decode(ids)
                cuts = np.append(0, ends)[(bounds[first : last + 1] - bounds[first]) // 4]
                found = pc.if_else(part.is_valid(), _binary(data, cuts), pa.scalar(None, pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, last - first) for c in batch.columns), found], [*names, "decoded"]
                )
                first = last

    rest = encoded.select(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(decode, f"{schema}, decoded binary")
