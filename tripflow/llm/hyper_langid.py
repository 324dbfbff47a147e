"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is its letters'
vectors, each rotated by its place, multiplied component by component
(binding).  A text is the sum of its trigrams' vectors (bundling), and so is a
language's prototype over its training texts.  A text gets the language whose
prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.words import chunks

DIMENSIONS = 1024
UNKNOWN = "und"
# Letters are folded to this many codes; code 0 is the gap between words.
CODES = 64
_SEED = 20240229
# Texts share their trigrams' vectors within a run of this many bytes.
RUN_BYTES = 1 << 20


@cache
def letter_codes() -> np.ndarray:
    """Code of every code point: a-z keep their own, other letters share the rest, non-letters are 0."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x30000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (CODES - 27)
    return table


@cache
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(_SEED).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bound vectors of trigram codes: each letter rotated by its place, then multiplied."""
    letters = letter_vectors()
    first, second, third = trigrams // CODES**2, trigrams // CODES % CODES, trigrams % CODES
    rotated = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    return (letters[first] * rotated[0][second] * rotated[1][third]).astype(np.float32)


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of every text: (text, trigram, count).

    Runs of non-letters count as one gap, and a gap stands before and after
    every text, so that each letter lies in a trigram.  Trigrams never span two
    texts and hold at least one letter.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    codes = np.zeros(len(points) + 2 * (len(offsets) - 1), np.uint8)
    codes[np.arange(len(points)) + 2 * doc + 1] = letter_codes()[np.minimum(points, 0x10FFFF)]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(starts) + 2)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (doc[1:] != doc[:-1])
    codes, doc = codes[keep].astype(np.int64), doc[keep]
    if len(codes) < 3:
        return (np.zeros(0, np.int64),) * 3
    grams = (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]
    inside = (doc[:-2] == doc[2:]) & (grams > 0)
    packed, count = np.unique(doc[:-2][inside] * CODES**3 + grams[inside], return_counts=True)
    return packed // CODES**3, packed % CODES**3, count


@dataclass
class Prototypes:
    languages: list[str]
    vectors: np.ndarray

    def classify(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the best language or -1, cosine from 0 to 1) for every text."""
        docs = len(offsets) - 1
        doc, gram, count = trigram_counts(data, offsets)
        best, score = np.full(docs, -1), np.zeros(docs)
        if not len(doc) or not self.languages:
            return best, score
        known, column = np.unique(gram, return_inverse=True)
        bundles = np.zeros((docs, DIMENSIONS), np.float32)
        # A slice of trigrams at a time keeps the tables small for texts of many scripts.
        for first in range(0, len(known), 4096):
            use = (column >= first) & (column < first + 4096)
            counts = np.zeros((docs, min(4096, len(known) - first)), np.float32)
            counts[doc[use], column[use] - first] = count[use]
            bundles += counts @ trigram_vectors(known[first : first + 4096])
        norms = np.linalg.norm(bundles, axis=1)
        cosine = bundles @ self.vectors.T / np.maximum(norms, 1e-9)[:, None]
        seen = np.bincount(doc, minlength=docs) > 0
        best[seen] = cosine[seen].argmax(axis=1)
        score[seen] = np.clip(cosine[seen].max(axis=1), 0, 1)
        return best, score


def learn_prototypes(docs: DataFrame) -> Prototypes:
    """One prototype per value of ``lang`` from ``text``; rows without either teach nothing.

    Every training text weighs the same, whatever its length.  Tasks bundle
    trigram weights per language, so only languages times trigrams, a number
    that does not grow with the corpus, reach the driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in chunks(batch.column(0), RUN_BYTES):
                doc, gram, count = trigram_counts(data, offsets)
                share = count / np.maximum(np.bincount(doc, weights=count, minlength=len(offsets) - 1), 1)[doc]
                own = lang[first + doc]
                for name in set(own):
                    use = own == name
                    total = totals.setdefault(name, np.zeros(CODES**3))
                    total += np.bincount(gram[use], weights=share[use], minlength=CODES**3)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "gram", "weight"]
            )

    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string"))
    weights = usable.mapInArrow(bundle, "lang string, gram long, weight double").groupBy("lang", "gram").agg(F.sum("weight").alias("weight"))
    table = weights.toPandas()
    languages = sorted(table["lang"].unique())
    vectors = np.zeros((len(languages), DIMENSIONS), np.float32)
    for k, name in enumerate(languages):
        own = table[table["lang"] == name].sort_values("gram")
        grams, weight = own["gram"].to_numpy(), own["weight"].to_numpy(np.float32)
        for first in range(0, len(own), 4096):
            vectors[k] += weight[first : first + 4096] @ trigram_vectors(grams[first : first + 4096])
    return Prototypes(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (replaced where they exist).

    ``lang_pred`` is ``und`` and ``score`` 0 where ``text`` is null, empty or
    has no letter, and for all texts if nothing was learned.  Equal cosines go
    to the alphabetically first language.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    position = names.index("text")
    labels = np.array([*prototypes.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(position), RUN_BYTES):
                best, score = prototypes.classify(data, offsets)
                own = [c.slice(first, len(best)) for c in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(labels[best], pa.string()), pa.array(score)], [*names, "lang_pred", "score"]
                )

    schema = docs.select(*names).withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return docs.select(*names).mapInArrow(predict, schema)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the given fold, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
