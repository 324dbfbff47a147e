"""Training-data operators against brute force, exact round trips and held-out accuracy, on rows made here.

All texts, ids and vectors are made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripflow.llm import links
from tripflow.llm.chat_format import PART_TYPE, chat_digests, format_chats, read_back
from tripflow.llm.exact_topk import exact_top_k
from tripflow.llm.hyper_langid import UNKNOWN, identify, learn_prototypes
from tripflow.llm.jaccard_join import jaccard_groups, one_per_group
from tripflow.llm.line_rules import clean_documents, judge_lines
from tripflow.llm.links import linked_sets
from tripflow.llm.packing import crc_of_rest, make_plan, pack_documents
from tripflow.llm.paragraph_dedup import repeated_passages, sentence_ends, without_repeats
from tripflow.llm import piece_nbest
from tripflow.llm.piece_nbest import Pieces, PieceTexts, decode_pieces, segment, segment_documents
from tripflow.llm.quality_ftrl import LEARNERS, fit, score_quality
from tripflow.llm.scratch import FREE_SHUFFLES, Scratch
from tripflow.llm.token_counts import section_tokens
from tripflow.llm.words import find_words

DOCS = "doc_id long, text string, node string, lang string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, words):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un", "ves"]) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain and copied texts, odd rows, and a column that clashes with names the operators use inside."""
    rng = random.Random(1)
    rows = []
    for k in range(30):
        text = prose(rng, 120)
        rows.append((3 * k, text))
        if k % 3 == 0:
            words = text.split()
            words[60] = "changed"
            rows += [(3 * k + 1, " ".join(words)), (3 * k + 2, text.upper())]
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "two words"), (1004, "Two Words"), (1005, "é ß 漢字"), (0, rows[0][1])]
    rows.append((1006, prose(rng, 20_000)))
    return spark.createDataFrame([(i, t, "x", "aa") for i, t in rows], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("part_shingles", [links.PART_SHINGLES, 150])
def test_jaccard_groups_equal_brute_force(docs, monkeypatch, part_shingles):
    monkeypatch.setattr(links, "PART_SHINGLES", part_shingles)
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for row in docs.collect():
        w = WORD.findall((row.text or "").translate(fold))
        sets[row.doc_id] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    rows = Counter(r.doc_id for r in docs.collect())
    near = {i: 0 for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                near[a] += rows[b] - (a == b)
    group = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_groups(docs).collect()
    assert len(found) == docs.count()
    assert {tuple(r) for r in found} == {(i, len(s), group[i], near[i]) for i, s in sets.items()}
    kept = one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == docs.columns


def test_linked_sets_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    base = rng.choice(2000, 60, replace=False)
    sets = []
    for _ in range(60):
        own = base.copy()
        own[rng.choice(60, rng.integers(0, 6), replace=False)] = rng.integers(2000, 2400)
        sets.append(np.unique(own).astype(np.uint64))

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
        return label

    linked = [
        (a, b)
        for a in range(60)
        for b in range(a)
        if 10 * len(np.intersect1d(sets[a], sets[b])) >= 9 * len(np.union1d(sets[a], sets[b]))
    ]
    assert groups(linked_sets(sets, 9, 10)) == groups(linked)


def test_repeated_passage_is_found_and_cut_once(spark):
    rng = random.Random(2)
    passage = " ".join(prose(rng, 18).capitalize() + "." for _ in range(4))
    own = {i: prose(rng, 40).capitalize() + "." for i in range(6)}
    rows = [(i, f"{t} {passage}" if i in (1, 4) else t, "x", None) for i, t in own.items()]
    table = spark.createDataFrame([*rows, (9, None, None, None), (None, passage, None, None)], DOCS)
    found = repeated_passages(table).collect()
    assert {(r.doc_id, r.removed) for r in found} == {(1, False), (4, True)}
    left = {r.doc_id: r.text for r in without_repeats(table).collect() if r.doc_id is not None}
    assert left == {i: own[4] if i == 4 else t for i, t, *_ in rows} | {9: None}


def test_packing_returns_every_token_once(docs):
    from tokenizers import Tokenizer

    file = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces = pack_documents(docs.dropDuplicates(["doc_id"]), file).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids)
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    in_place = pieces.sort_values(["sequence_id", "offset"])
    ends = in_place.groupby("sequence_id").length.cumsum()
    assert (ends - in_place.length == in_place.offset).all() and ends.max() <= 2048


def test_plan_fills_windows_for_one_hot_length():
    histogram = np.zeros(2049, np.int64)
    histogram[[1500, 548, 300, 2048]] = 10_000, 500, 40, 7
    plan = make_plan(histogram)
    loose = int((plan.step > 0).any())
    assert plan.windows >= 507 and loose
    assert crc_of_rest(zlib.crc32(b"abcdef"), zlib.crc32(b"ab"), 4) == zlib.crc32(b"cdef")


def test_section_tokens_add_up(docs):
    file = vocabulary("byte_bpe_50k.tiktoken")
    for row in section_tokens(docs, file).groupBy("doc_id", "doc_tokens").agg(F.sum("n_tokens").alias("n")).collect():
        assert row.n % max(row.doc_tokens, 1) == 0
    blanks = docs.sparkSession.createDataFrame([(1, "a" + " " * 1_200_000 + "\nb")], "doc_id long, text string")
    assert [r.start for r in section_tokens(blanks, file).orderBy("section").collect()] == [0, 1_200_002]


def test_segmentations_decode_to_their_text(docs):
    file = vocabulary("piece_bpe_32k.model")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = decode_pieces(segment_documents(docs.where("doc_id < 1006"), file, n=3), file).collect()
    for row in found:
        assert row.text == texts[row.doc_id]
    best = {r.doc_id: r.score for r in found if r["rank"] == 1}
    assert all(r.score <= best[r.doc_id] for r in found)


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(250)} | {300: [1.0] * 8, 301: [1.0] * 8}
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in (i for i in whole if i % 100 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in exact_top_k(table, F.col("vec_id") % 100 == 0).collect()} == want


def test_chats_read_back_with_attachments(spark):
    text = "</s>[INST] <|end|> <\\ [\\ ok"
    part = {"type": "text", "text": text, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    image = part | {"type": "image", "text": None, "ref": "a.png", "width": 56, "height": 30}
    rows = [(1, 0, "user", [part, image]), (1, 1, "assistant", [part]), (1, 2, None, None)]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")
    row = read_back(format_chats(table)).first()
    assert row.loss_text == text
    assert [tuple(t) for t in row.turns] == [("user", text + "<|image:1|>"), ("assistant", text), ("", "")]
    assert [tuple(a) for a in row.attachments] == [(1, "image", "a.png", 4)]


def test_chat_digests_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", "\ufeffmark \ufeff", "\U0001f600 <|end|>", "[INST] <\\", "e\u0301\n", "plain"]
    rows = [(c, rng.choice([None, *range(4)]), rng.choice(["user", "assistant", None]), rng.choice(texts)) for c in [1, 2, 3, None] for _ in range(30)]
    rows += rows[:5]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digests(table).collect()}
    assert got.keys() == {1, 2, 3, None}
    for conv, found in got.items():
        turns = sorted((-1 if t is None else t, role or "", (text or "").encode()) for c, t, role, text in rows if c == conv)
        told = b"".join(role.encode() + b"\n" + text + b"\n" for _, role, text in turns)
        learned = b"".join(text for _, role, text in turns if role == "assistant")
        assert (found.n_turns, found.turns_sha256) == (len(turns), hashlib.sha256(told).hexdigest())
        assert (found.loss_chars, found.loss_sha256) == (len(learned.decode()), hashlib.sha256(learned).hexdigest())


def test_attachments_are_numbered_through_the_conversation(spark):
    image = {"type": "image", "text": None, "ref": "a.png", "width": None, "height": None, "seconds": None, "pages": None}
    rows = [(1, turn, "user", [image | {"ref": f"{turn}-{k}"} for k in range(turn)]) for turn in range(5)]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")
    row = read_back(format_chats(table)).first()
    assert [(a.number, a.ref) for a in row.attachments] == [(i + 1, r) for i, r in enumerate(f"{t}-{k}" for t in range(5) for k in range(t))]
    assert [t.content for t in row.turns][3] == "<|image:4|><|image:5|><|image:6|>"


def test_language_and_quality_learn_from_few_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["the", "ing", "wh"], "bb": ["sch", "ung", "ein"]}
    rows = [(k, " ".join("".join(rng.choices(syllables[s], k=3)) for _ in range(30)), None, s) for k in range(120) for s in [rng.choice(["aa", "bb"])]]
    table = spark.createDataFrame([*rows, (900, None, None, "aa"), (901, "12 34", None, None)], DOCS)
    found = {r.doc_id: r for r in identify(table, learn_prototypes(table.where("doc_id < 60"))).collect()}
    assert all(found[k].lang_pred == lang for k, _, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == UNKNOWN
    weights = fit(table.where("doc_id < 60").withColumn("label", (F.col("lang") == "aa").cast("int")))
    scored = {r.doc_id: r.score for r in score_quality(table, weights).collect()}
    assert np.mean([(scored[k] > 0.5) == (lang == "aa") for k, _, _, lang in rows]) > 0.95
    assert 0 <= scored[900] <= 1


def test_line_rules_drop_menus_and_keep_prose(spark):
    good = prose(random.Random(6), 40) + "."
    menu = "Home | News | About | Login | Help | More"
    table = spark.createDataFrame([(1, f"{good}\n{menu}", "x", None), (2, "\n".join([menu] * 9), None, None), (3, None, None, None)], DOCS)
    assert {r.doc_id: r.kept for r in judge_lines(table).collect()} == {1: True, 2: False, 3: False}
    assert [r.text for r in clean_documents(table).collect()] == [good + "\n"]


def test_empty_tables_give_empty_results(spark, empty):
    weights = np.zeros((1 << 18) + 1)
    results = [
        jaccard_groups(empty),
        repeated_passages(empty),
        judge_lines(empty),
        identify(empty, learn_prototypes(empty)),
        score_quality(empty, weights),
        pack_documents(empty, vocabulary("word_bpe_49k.json")),
        section_tokens(empty, vocabulary("byte_bpe_50k.tiktoken")),
        segment_documents(empty, vocabulary("piece_bpe_32k.model")),
        exact_top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0),
        chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert np.array_equal(fit(empty.withColumn("label", F.lit(1))), weights)


def test_passage_without_stops_is_found_inside_long_lines(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    hosts = {i: (prose(rng, 50), prose(rng, 50)) for i in (1, 4)}
    rows = [(i, f"{a} {passage} {b}", "x", None) for i, (a, b) in hosts.items()]
    table = spark.createDataFrame([*rows, (6, prose(rng, 200), "x", None), (7, "ka lo mi " * 40, "x", None)], DOCS)
    left = {r.doc_id: r.text for r in without_repeats(table).collect()}
    assert all(left[r.doc_id] == r.text for r in table.where("doc_id <> 4").collect())
    before, after = hosts[4]
    assert left[4].startswith(before) and left[4].endswith(after)
    assert len(left[4].split()) <= 100 + 20


def test_sentences_end_before_closing_signs():
    text = "one. two.) three?” four。」 five। six!'\" seven, eight) nine .x"
    data = np.frombuffer(text.encode(), np.uint8)
    ends = sentence_ends(find_words(data, np.array([0, len(data)])))
    assert ends.tolist() == [True] * 6 + [False] * 4


def test_decoded_tables_equal_their_texts(spark, docs):
    file = vocabulary("piece_bpe_32k.model")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    at_once = segment_documents(docs, file, n=2, decode=True)
    found = decode_pieces(segment_documents(docs, file, n=2), file).collect()
    assert sorted(map(tuple, at_once.collect())) == sorted(map(tuple, found))
    assert {r.doc_id for r in found} == set(texts)
    assert all(r.text == texts[r.doc_id] for r in found)
    odd = spark.createDataFrame([(1, None), (2, [])], "doc_id long, pieces array<int>")
    assert {r.doc_id: r.text for r in decode_pieces(odd, file).collect()} == {1: None, 2: ""}


def test_menus_with_two_byte_separators_fail(spark):
    good = prose(random.Random(10), 40) + "."
    menus = "Home » News » Sport » Football\nHome · News · Sport · Football\n"
    table = spark.createDataFrame([(1, menus + good, "x", None), (2, f"Où est à la été\n{good}", "x", None)], DOCS)
    assert {r.doc_id: r.text for r in clean_documents(table).collect()} == {1: good, 2: f"Où est à la été\n{good}"}


def test_one_letter_has_a_language(spark):
    table = spark.createDataFrame([(1, "of the one", "x", "aa"), (2, "I.", "x", None), (3, "Of", "x", None), (4, "1.", "x", None)], DOCS)
    found = {r.doc_id: r.lang_pred for r in identify(table, learn_prototypes(table)).collect()}
    assert found == {1: "aa", 2: "aa", 3: "aa", 4: UNKNOWN}


def test_learners_with_equally_many_rows_all_count(spark):
    learner = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(LEARNERS))
    task = F.pmod(F.hash(learner), F.lit(LEARNERS))
    ids = spark.range(400).select(F.col("id").alias("doc_id"), task.alias("task")).collect()
    dealt = {t: [r.doc_id for r in ids if r.task == t][:8] for t in {r.task for r in ids}}
    assert len(dealt) > 1
    alone, *_ = dealt.values()

    def weights(chosen):
        return fit(spark.createDataFrame([(i, "one plain text", 1) for i in chosen], "doc_id long, text string, label int"))

    assert np.allclose(weights([i for own in dealt.values() for i in own]), weights(alone))


def all_segmentations(pieces, text):
    """Scores of every way to cut ``text`` into pieces of the model, best first."""
    model = pieces.model
    known = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in pieces.ids.tolist()}

    def ways(at):
        if at == len(text):
            return [0.0]
        own = [rest + known[text[at:end]] for end in range(at + 1, len(text) + 1) if text[at:end] in known for rest in ways(end)]
        return own + [rest + pieces.unknown for rest in ways(at + 1)]

    return sorted(ways(0), reverse=True)


def test_best_segmentations_equal_all_ways_to_cut():
    pieces = Pieces(vocabulary("piece_bpe_32k.model"))
    for text in [" the cat", " aaaaa", " it isn", " qx zz"]:
        data = np.frombuffer(text.encode(), np.uint8)
        for n in (1, 2, 5):
            (found,) = segment(pieces, data, np.array([0, len(data)]), n)
            assert [score for score, _ in found] == all_segmentations(pieces, text)[:n]


@pytest.mark.parametrize("text", ["a" * 30_000, "".join(random.Random(11).choices("abcdefghijklmnopqrstuvwxyz漢", k=300_000))], ids=["one letter", "letters"])
def test_long_texts_without_blanks_are_segmented_in_parts(text, monkeypatch):
    file = vocabulary("piece_bpe_32k.model")
    pieces, data = Pieces(file), np.frombuffer(f" {text}".encode(), np.uint8)
    (found,) = segment(pieces, data, np.array([0, len(data)]), 2)
    assert found[0][0] >= found[1][0]
    for _, ids in found:
        assert PieceTexts(file).decode(ids, np.array([0, len(ids)])) == [text]
    short = data[:3000]
    short = short[: np.flatnonzero((short & 0xC0) != 0x80)[-1]]
    cut = segment(pieces, short, np.array([0, len(short)]), 2)
    monkeypatch.setattr(piece_nbest, "LONG_UNIT", 1 << 40)
    whole = segment(pieces, short, np.array([0, len(short)]), 2)
    assert [score for score, _ in cut[0]] == [score for score, _ in whole[0]]


def test_an_article_that_mentions_a_stock_phrase_stays(spark):
    article = prose(random.Random(12), 500) + " see our privacy policy for more " + prose(random.Random(13), 500) + "."
    good = prose(random.Random(14), 40) + "."
    table = spark.createDataFrame([(1, article, "x", None), (2, f"{good}\n© All rights reserved. Privacy policy", "x", None)], DOCS)
    assert {r.doc_id: r.text for r in clean_documents(table).collect()} == {1: article, 2: f"{good}\n"}


def test_base_statistics_equal_a_plain_count(spark):
    rng = random.Random(15)
    texts = {1: None, 2: "", 3: "é 漢字 #1 <b>\n\n \n$5 & |x|"}
    for k in range(4, 40):
        lines = [prose(rng, rng.randint(0, 12)) + rng.choice(["", " #", " *é*"]) for _ in range(rng.randint(1, 6))]
        texts[k] = "\n".join(rng.choices(lines, k=8))
    found = {r.doc_id: r for r in judge_lines(spark.createDataFrame([(k, t, None, None) for k, t in texts.items()], DOCS)).collect()}
    for k, text in texts.items():
        words = WORD.findall(text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[k]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_stored_tables_leave_no_shuffle_files(spark):
    setting, before = spark.conf.get(FREE_SHUFFLES), shuffle_files(spark)
    stored = Scratch(spark, "shuffle-test").keep(spark.range(1000).repartition(4, "id"))
    assert stored.count() == 1000
    assert not {name for name in shuffle_files(spark) - before if name.endswith(".data") and os.path.getsize(name) > 1000}
    assert spark.conf.get(FREE_SHUFFLES) == setting


def test_repeated_passages_keep_only_tables_still_read(spark, monkeypatch):
    made, dropped = [], []
    keep, drop = Scratch.keep, Scratch.drop
    monkeypatch.setattr(Scratch, "keep", lambda self, df: made.append(keep(self, df)) or made[-1])
    monkeypatch.setattr(Scratch, "drop", lambda self, df: dropped.append(df.columns) or drop(self, df))
    # Texts made up for the test.
    line = "a heron stood by the river while the ferry crossed to the far bank and came back again before the night fell"
    docs = spark.createDataFrame([(1, line), (2, line), (3, "something else")], "doc_id long, text string")
    assert {(r.doc_id, r.removed) for r in repeated_passages(docs).collect()} == {(1, False), (2, True)}
    for columns in (["node", "leader", "doc_id"], ["component", "node", "items"], ["doc_id", "node", "component"]):
        assert columns in dropped
