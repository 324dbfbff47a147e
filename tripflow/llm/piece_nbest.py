"""N-best segmentation of texts into SentencePiece pieces, and decoding.

All segmentations of a text form a lattice of pieces.  A forward Viterbi pass
gives the best score from the start to every position.  A search that builds
segmentations backward from the end uses these scores as its heuristic.  They
are exact, so A* finishes segmentations in order of score and explores no more
than it returns.

No piece holds a space after another character, so a text splits into units
(spaces and the characters after them) whose segmentations are independent.
Each distinct unit of a run of texts is solved once, many units side by side.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripflow.llm.words import chunks, hash_parts, mix, running_hash, span_hash

SPACE = 32
# Scores below this mark pieces that a model never uses.
UNUSED = -1e8
UNKNOWN_PENALTY = 10.0
# Texts share the segmentations of their common units within a run of this many bytes.
RUN_BYTES = 768 << 10
# Bytes of units whose lattices are in memory at a time; each takes about a kilobyte.
LATTICE_BYTES = 64 << 10
# Longer units are cut where no piece reaches across, and are searched for such places part by part.
LONG_UNIT, SCANNED_BYTES = 256, 64 << 10
DECODED_ROWS = 256


class Pieces:
    """Pieces of a model with byte fallback, found by hash."""

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [
            i
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            and model.get_score(i) > UNUSED
        ]
        raw = [model.id_to_piece(i).replace("▁", " ").encode() for i in plain]
        if any(b" " in piece.lstrip(b" ") for piece in raw):
            raise ValueError("a piece holds a space after another character")
        data = np.frombuffer(b"".join(raw), np.uint8)
        end = np.cumsum([len(piece) for piece in raw])
        start = end - [len(piece) for piece in raw]
        keys = span_hash(running_hash(data), start, end)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        self.scores = np.array([model.get_score(i) for i in plain])[order]
        # Most stretches of a text are no piece; a table by the hash's first bits tells so at once.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        self.lengths = sorted(set((end - start).tolist()))
        self.unknown = self.scores.min() - UNKNOWN_PENALTY
        self.byte_ids = np.zeros(256, np.int64)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i


class PieceTexts:
    """The bytes that every piece of a model stands for, for decoding whole columns of segmentations."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)

        def text(i: int) -> bytes:
            if model.is_control(i):
                return b""
            if model.is_unknown(i):
                return " ⁇ ".encode()
            piece = model.id_to_piece(i)
            return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

        texts = [text(i) for i in range(model.get_piece_size())]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.size = np.array([len(t) for t in texts])
        self.start = np.cumsum(self.size) - self.size

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of the segmentations ``ids[bounds[k]:bounds[k + 1]]``, without the space added before each."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.size):
            raise ValueError("a piece is not in the model")
        size = self.size[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        raw = self.data[np.arange(ends[-1]) + np.repeat(self.start[ids] - ends[:-1], size)].tobytes()
        cuts = ends[bounds].tolist()
        return [raw[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class Lattice:
    """Lattices of many units side by side, with their forward scores and best segmentations.

    ``start`` and ``end`` bound the units in ``data``.  Every byte has an arc of
    its own as fallback: the first byte of a character costs the unknown score,
    the others nothing, and pieces never begin or end inside a character.

    Nodes are numbered place by place, and within a place from the longest unit
    to the shortest.  All units then advance together over plain slices.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray):
        size = end - start
        by_size = np.argsort(-size, kind="stable")
        self.first = np.empty(len(size), np.int64)
        self.first[by_size] = np.arange(len(size))
        # Units that reach each place, and the first node of each place.
        reach = len(size) - np.searchsorted(size[by_size[::-1]], np.arange(size.max() + 1))
        base = np.append(0, np.cumsum(reach))
        self.last = base[size] + self.first
        place = np.repeat(np.arange(len(reach)), reach)
        rank = np.arange(base[-1]) - base[place]
        unit = by_size[rank]
        byte, left = start[unit] + place, size[unit] - place
        total, factor = hash_parts(sums, byte)
        inner = np.flatnonzero(left > 0)
        value = data[byte[inner]]
        lead = (value & 0xC0) != 0x80
        arcs = [(inner, base[place[inner] + 1] + rank[inner], pieces.byte_ids[value], np.where(lead, pieces.unknown, 0.0))]
        open_nodes = inner[lead]
        for length in pieces.lengths:
            open_nodes = open_nodes[left[open_nodes] >= length]
            if not len(open_nodes):
                break
            to = base[place[open_nodes] + length] + rank[open_nodes]
            key = mix((total[to] - total[open_nodes]) * factor[open_nodes])
            likely = np.flatnonzero(pieces.maybe[key >> np.uint64(44)])
            key = key[likely]
            at = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
            hit = pieces.keys[at] == key
            at, likely = at[hit], likely[hit]
            arcs.append((open_nodes[likely], to[likely], pieces.ids[at], pieces.scores[at]))
        source, target, piece, score = (np.concatenate(x) for x in zip(*arcs, strict=True))
        order = np.argsort(target, kind="stable")
        self.source, self.target, self.piece, self.score = source[order], target[order], piece[order], score[order]
        ahead = list(zip(base[1:-1].tolist(), base[2:].tolist(), strict=True))
        self.forward = self._best(self.source, self.target, self.score, ahead)
        order = np.argsort(source, kind="stable")
        behind = list(zip(base[:-2].tolist(), (base[:-2] + reach[1:]).tolist(), strict=True))[::-1]
        backward = self._best(target[order], source[order], score[order], behind)
        self._follow_best(size, backward, unit)

    def _best(self, source: np.ndarray, target: np.ndarray, score: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
        """Best score of a way to every node, over arcs sorted by target.

        ``spans`` are the nodes to solve, one place after another; every one of
        them has an arc, and all other nodes score 0.
        """
        best = np.zeros(int(self.last.max()) + 1)
        begin = np.append(0, np.cumsum(np.bincount(target, minlength=len(best))))
        for low, high in spans:
            a, b = begin[low], begin[high]
            best[low:high] = np.maximum.reduceat(best[source[a:b]] + score[a:b], begin[low:high] - a)
        return best

    def _follow_best(self, size: np.ndarray, backward: np.ndarray, unit_of: np.ndarray) -> None:
        """Pieces of the best segmentation of every unit, and how far its second best falls short."""
        through = self.forward[self.source] + self.score
        tight = np.flatnonzero(through == self.forward[self.target])
        ends = self.target[tight]
        new = np.diff(ends, prepend=-1) > 0
        back = np.zeros(len(self.forward), np.int64)
        back[ends[new]] = tight[new]
        units, node, steps, on_best = np.arange(len(size)), self.last.copy(), [], np.zeros(len(self.source), bool)
        while len(units):
            arc = back[node]
            on_best[arc] = True
            steps.append((units, self.piece[arc]))
            node = self.source[arc]
            going = node > self.first[units]
            units, node = units[going], node[going]
        unit = np.concatenate([s[0] for s in steps])
        self.count = np.bincount(unit, minlength=len(size))
        self.begin = np.cumsum(self.count) - self.count
        turn = np.repeat(np.arange(len(steps)), [len(s[0]) for s in steps])
        self.best = np.zeros(len(unit), np.int64)
        self.best[self.begin[unit] + self.count[unit] - 1 - turn] = np.concatenate([s[1] for s in steps])
        other = np.where(on_best, -np.inf, through + backward[self.target])
        second = np.full(len(size), -np.inf)
        np.maximum.at(second, unit_of[self.source], other)
        self.gap = self.forward[self.last] - second

    def n_best(self, unit: int, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of one unit, (score, pieces), by backward A*."""
        first, found = int(self.first[unit]), []
        heap = [(-self.forward[self.last[unit]], 0, int(self.last[unit]), 0.0, ())]
        made = 0
        while heap and len(found) < n:
            _, _, node, behind, tail = heapq.heappop(heap)
            if node == first:
                ids = []
                while tail:
                    ids.append(tail[0])
                    tail = tail[1]
                found.append((behind, ids))
                continue
            a, b = np.searchsorted(self.target, [node, node + 1])
            for arc in range(int(a), int(b)):
                source, score = int(self.source[arc]), behind + float(self.score[arc])
                if self.forward[source] > -np.inf:
                    # Of equally good ways the newest goes on, so that one of them soon reaches the start.
                    made -= 1
                    heapq.heappush(heap, (-(score + self.forward[source]), made, source, score, (int(self.piece[arc]), tail)))
        return found


def open_places(pieces: Pieces, data: np.ndarray, sums: np.ndarray, start: int, end: int) -> np.ndarray:
    """Places inside a long unit that no piece reaches across; segmentations on either side are independent."""
    found = []
    longest = pieces.lengths[-1]
    for low in range(start, end, SCANNED_BYTES):
        # Pieces that begin before this part can reach into it.
        first, high = max(start, low - longest), min(low + SCANNED_BYTES, end)
        begin = np.arange(first, high)
        total, factor = hash_parts(sums, begin)
        change = np.zeros(high - first + longest + 1, np.int32)
        for length in pieces.lengths[1:] if pieces.lengths[0] == 1 else pieces.lengths:
            n = min(len(begin), end - first - length + 1)
            if n <= 0:
                break
            key = mix((sums[begin[:n] + length] - total[:n]) * factor[:n])
            likely = np.flatnonzero(pieces.maybe[key >> np.uint64(44)])
            at = np.minimum(np.searchsorted(pieces.keys, key[likely]), len(pieces.keys) - 1)
            hit = likely[pieces.keys[at] == key[likely]]
            np.add.at(change, hit + 1, 1)
            np.add.at(change, hit + length, -1)
        free = np.cumsum(change[: high - first]) == 0
        found.append(first + np.flatnonzero(free & ((data[first:high] & 0xC0) != 0x80) & (begin >= max(low, start + 1))))
    return np.concatenate(found)


def lattices(pieces: Pieces, data: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices of all units, each with the numbers of its units; units of about one length stand together."""
    order = np.argsort(end - start, kind="stable")
    cuts = np.flatnonzero(np.diff(np.cumsum((end - start)[order]) // LATTICE_BYTES)) + 1
    for group in np.split(order, cuts):
        yield group, Lattice(pieces, data, sums, start[group], end[group])


def segment(pieces: Pieces, data: np.ndarray, offsets: np.ndarray, n: int) -> list[list[tuple[float, np.ndarray]]]:
    """The n best segmentations of every text, each text beginning with its added space.

    A text in the n best changes at most the ``n - 1`` units whose second best
    segmentation costs least, so only these are searched.
    """
    docs = len(offsets) - 1
    if not len(data):
        return [[(0.0, np.zeros(0, np.int32))] for _ in range(docs)]
    space = data == SPACE
    opens = np.zeros(len(data), bool)
    opens[1:] = space[1:] & ~space[:-1]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(opens)
    sums = running_hash(data)
    size = np.diff(np.append(start, len(data)))
    for at in np.flatnonzero(size > LONG_UNIT):
        opens[open_places(pieces, data, sums, int(start[at]), int(start[at] + size[at]))] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data))
    _, sample, unit = np.unique(span_hash(sums, start, end), return_index=True, return_inverse=True)
    total, gap = np.zeros(len(sample)), np.zeros(len(sample))
    count, begin, flat, filled = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64), [], 0
    for group, lattice in lattices(pieces, data, sums, start[sample], end[sample]):
        total[group], gap[group], count[group] = lattice.forward[lattice.last], lattice.gap, lattice.count
        begin[group] = lattice.begin + filled
        flat.append(lattice.best.astype(np.int32))
        filled += len(flat[-1])
    pieces_of = np.concatenate(flat)
    bounds = np.searchsorted(start, offsets)
    texts = [unit[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    doubtful = [np.sort(np.argsort(gap[own], kind="stable")[: n - 1]) for own in texts]
    searched = np.unique(np.concatenate([own[at] for own, at in zip(texts, doubtful, strict=True)]).astype(np.int64))
    known: dict[int, list[tuple[float, list[int]]]] = {}
    if len(searched):
        for group, lattice in lattices(pieces, data, sums, start[sample[searched]], end[sample[searched]]):
            known |= {int(searched[k]): lattice.n_best(at, n) for at, k in enumerate(group.tolist())}
    results = []
    for own, places in zip(texts, doubtful, strict=True):
        size = count[own]
        ends = np.cumsum(size)
        best = pieces_of[np.repeat(begin[own] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        # (loss, changes): changes name the unit and which of its segmentations stands there.
        ranked: list[tuple[float, tuple]] = [(0.0, ())]
        for at in places.tolist():
            choices = known[int(own[at])]
            ranked = heapq.nsmallest(
                n,
                (
                    (loss + choices[0][0] - score, changes + (((at, k),) if k else ()))
                    for loss, changes in ranked
                    for k, (score, _) in enumerate(choices)
                ),
            )
        answers = []
        for loss, changes in ranked:
            parts, done = [], 0
            for at, k in changes:
                parts += [best[done : ends[at] - size[at]], np.array(known[int(own[at])][k][1], np.int32)]
                done = ends[at]
            answers.append((float(total[own].sum() - loss), np.concatenate([*parts, best[done:]])))
        results.append(answers)
    return results


def segment_documents(docs: DataFrame, model_file: str, n: int = 2, decode: bool = False) -> DataFrame:
    """The n best segmentations of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``rank`` (from 1, best first), ``score`` (the sum of the
    pieces' scores) and ``pieces``; with ``decode`` also ``text``, decoded from the
    pieces by the same task, which spares a second pass of the table.  Equal scores come in a fixed order.  Texts
    with fewer segmentations have fewer rows; a null or empty text has one
    without pieces.  Repeated rows are segmented each.  An empty table gives an
    empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, texts = Pieces(model_file), PieceTexts(model_file) if decode else None
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1), RUN_BYTES):
                found = segment(pieces, data, offsets, n)
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                flat = [answer for f in found for answer in f]
                ends = np.concatenate([[0], np.cumsum([len(ids) for _, ids in flat])]).astype(np.int32)
                ids = np.concatenate([ids for _, ids in flat]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
                decoded = [pa.array(texts.decode(ids, ends), pa.string())] if decode else []
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + rows)),
                        pa.array([k + 1 for f in found for k in range(len(f))], pa.int32()),
                        pa.array([score for score, _ in flat], pa.float64()),
                        lists,
                        *decoded,
                    ],
                    names,
                )

    names = ["doc_id", "rank", "score", "pieces", *(["text"] if decode else [])]
    kind = docs.schema["doc_id"].dataType.simpleString()
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("")
    return docs.select("doc_id", spaced.alias("text")).mapInArrow(
        encode, f"doc_id {kind}, rank int, score double, pieces array<int>{', text string' if decode else ''}"
    )


def decode_pieces(segmented: DataFrame, model_file: str) -> DataFrame:
    """``segmented`` with ``text`` added (replaced where it exists), decoded from ``pieces``.

    All other columns stay.  Bytes that are no valid text become replacement
    marks.  No pieces give an empty text, and null pieces a null one.  A piece
    that the model does not have is an error.
    """
    names = [c for c in segmented.columns if c != "text"]
    position = names.index("pieces")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = PieceTexts(model_file)
        for batch in batches:
            # A few rows at a time, because every byte of text takes several in between.
            for first in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                lists = part.column(position)
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                found = texts.decode(lists.flatten().to_numpy(zero_copy_only=False), ends.astype(np.int64))
                column = pa.array(found, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*names, "text"])

    rest = segmented.select(*names)
    return rest.mapInArrow(decode, rest.withColumn("text", F.lit(None).cast("string")).schema)
