"""Vector codes, byte-level tokens and the trie of conversations against plain versions of the same rules.

All texts, vectors and chat turns are made up for these tests.
"""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from tripflow.llm import byte_bpe, prefix_trie, vector_codes

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "s", "t", "re", "ve", "ll", "d", "m", "'", "'", " ", "  ", "\n", "\t", "　", "1", "²", "!", "é", "漢", "x", "🙂", "."]
TURNS = "conv_id long, turn long, role string, text string, depth string"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs(ranks):
    return byte_bpe.BytePairs(ranks)


@pytest.fixture(scope="module")
def plain(pairs):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def encode(pairs, texts):
    raw = [t.encode() for t in texts]
    offsets = np.append(0, np.cumsum([len(t) for t in raw]))
    ids, bounds = pairs.encode(np.frombuffer(b"".join(raw), np.uint8), offsets)
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def test_tokens_equal_those_of_the_split_pattern(pairs, plain):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(4000)]
    assert encode(pairs, texts) == [plain.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("text", ["the cat's " * 150_000, "word" * 20_000, " " * 1_500_000 + "x", "é" * 3000 + "'s"], ids=["words", "letters", "blanks", "accents"])
def test_long_texts_are_encoded_in_parts(pairs, plain, text):
    (ids,) = encode(pairs, [text])
    if not text.startswith(" "):  # the pattern engine fails on so many blanks
        assert ids == plain.encode_ordinary(text)
    assert pairs.decode(np.array(ids))[0].tobytes() == text.encode()


def test_encoded_tables_decode_to_their_texts(spark, ranks, plain):
    texts = {1: "It's <|endoftext|> here", 2: None, 3: "", 4: "Où ça ? 漢字 🙂\n\n", 5: "x " * 9}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(found) == 6
    for row in found:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert (row.n_tokens, row.decoded.decode()) == (len(row.ids) // 4, text)
    odd = spark.createDataFrame([(1, None, "kept")], "doc_id long, ids binary, note string")
    assert byte_bpe.decode_documents(odd, ranks).collect() == [(1, None, "kept", None)]
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0


def test_nearest_entries_equal_all_distances(monkeypatch):
    rng = np.random.default_rng(0)
    for leaves in (2, 4096):
        monkeypatch.setattr(vector_codes, "SUBTREE_LEAVES", leaves)
        for _ in range(50):
            parts, entries = rng.integers(-3, 3, (rng.integers(1, 200), 4)), rng.integers(-3, 3, (rng.integers(1, 9), 4))
            leaf, place, count = vector_codes.distinct_parts(parts)
            code, distance = vector_codes.nearest_entries(leaf, entries)
            want = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
            assert (code[place] == want.argmin(axis=1)).all() and (distance[place] == want.min(axis=1)).all()
            assert (leaf[place] == parts).all() and count.sum() == len(parts)


def test_codebooks_and_codes_equal_a_plain_version(spark):
    rng = np.random.default_rng(1)
    vectors = {int(i): rng.normal(size=8).round(2).tolist() for i in rng.permutation(300)}
    vectors |= {k: [0.5] * 8 for k in range(300, 400)}
    odd = [(900, None, None), (901, [None] * 8, None), (902, [float("nan")] * 8, None), (903, [float("inf")] * 8, None), (904, [], None)]
    table = spark.createDataFrame([*[(i, v, "x") for i, v in vectors.items()], *odd], "vec_id long, embedding array<double>, code string")
    kept = vector_codes.complete_vectors(table)
    books = vector_codes.learn_codebooks(kept, parts=4, entries=16)
    whole = np.floor(256 * np.array([vectors[i] for i in sorted(vectors)])).astype(int).reshape(-1, 4, 2)
    want = whole[:16].transpose(1, 0, 2).copy()
    for part, book in enumerate(want):
        for _ in range(2):
            near = ((whole[:, part, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(near):
                own = whole[near == entry, part]
                book[entry] = own.sum(axis=0) // len(own)
    assert (books == want).all()
    rows = vector_codes.decode_vectors(vector_codes.encode_vectors(kept, books), books).collect()
    assert sorted(r.vec_id for r in rows) == sorted(vectors)
    for row in rows:
        vector = whole[row.vec_id]
        distances = ((vector[:, None] - want) ** 2).sum(axis=2)
        assert list(row.code) == distances.argmin(axis=1).tolist() and row.error == distances.min(axis=1).sum()
        assert ((np.array(row.decoded) - vector.ravel()) ** 2).sum() == row.error
    empty = kept.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.learn_codebooks(empty)).count() == 0


def plain_trie(turns, conversations):
    """The same nodes by listing every conversation's prefixes."""
    told = defaultdict(list, {c: [] for c in conversations})
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        told[conv].append((role or "", text or ""))
    members, below = defaultdict(list), defaultdict(set)
    for conv, own in sorted(told.items()):
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
            if depth:
                below[tuple(own[: depth - 1])].add(tuple(own[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[k] for k in below[node])
    return {
        (
            *(own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(below[node]), leaves[node], saved[node]),
            hashlib.sha256(",".join(str(c) for c in own if len(told[c]) == len(node)).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


@pytest.mark.parametrize("shared", [1, 5, 10_000])
def test_trie_equals_a_plain_version(spark, monkeypatch, shared):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shared)
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["yes", "né", None]), "x") for c in range(60) for t in range(rng.randint(0, 5))]
    turns += [(100 + c, None, "user", "hello", None) for c in range(12)]
    table = spark.createDataFrame([*turns, (None, 0, "user", "lost", None)], TURNS)
    names = spark.createDataFrame([(c,) for c in [*range(60), 7, None]], "conv_id long")
    found = prefix_trie.prefix_trie(table, names).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_trie(turns, range(60))


def test_trie_of_nothing_is_empty(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_queue_spills_and_keeps_order():
    rng = random.Random(4)
    messages = [(rng.randint(0, 40), rng.randint(0, 3), k) for k in range(3000)]
    queue = prefix_trie.SpillingQueue(limit=100)
    for message in messages:
        queue.add(message)
    assert len(queue.runs) > 10
    found = [m for a in range(41) for b in range(4) for m in queue.take((a, b))]
    assert sorted(found) == sorted(messages)
    assert [m[:2] for m in found] == sorted(m[:2] for m in messages)
