"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import zlib
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from larder.llm import (
    bpe, chat, components, decontaminate, language, rule_forest, simhash, substring_dedup, token_shards, toxicity, warc,
)
from larder.llm.files import new_folder

DOCS = "doc_id long, text string, source string, score double"
ODD = [None, "", " \n\t", "x" * 300_000, "漢字かな" * 400, "a  b c <|endoftext|>d", "Don't l'été, 1234!", "same text here", "same text here"]


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark, tmp_path_factory):
    """Operators store results where the session says; tests name a folder of their own."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))


def sentence(rng, n):
    return " ".join("w%d" % rng.randrange(4000) for _ in range(n))


def frame(spark, texts):
    """Rows with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "s", 0.5) for i, t in enumerate(texts)], DOCS)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 40)}


def test_fingerprint_links_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 40, np.int64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(62, rng.integers(0, 4), replace=False)) for b in base for _ in range(20)]
    prints = sorted({*near, *(int(b) for b in base)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), group=16)
    got = dict(map(tuple, components.components(links).collect()))
    values, label = np.array(prints), np.arange(len(prints))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 2)
    label = components.join_labels(label, a, b)
    assert [got.get(p, p) for p in prints] == values[label].tolist()


def test_near_duplicates_on_odd_rows(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, ODD)).collect()}
    assert [got[i].component_id for i in (0, 1, 2, 7, 8)] == [0, 0, 0, 7, 7]
    assert got[0].fingerprint == "0" * 16 and len(got) == len(ODD)


def test_shared_passages_go_from_all_but_one_document(spark):
    rng = random.Random(1)
    passage, line = sentence(rng, 55), sentence(rng, 8)
    texts = [sentence(rng, rng.randrange(5, 60)) + " " + (passage if i % 3 == 0 else line) + "\n" + sentence(rng, 30) for i in range(30)]
    docs = frame(spark, [*texts, *ODD])
    got = {r.doc_id: r for r in substring_dedup.remove_shared_passages(docs, removed_column="removed").collect()}
    assert got[0].text == texts[0]
    for i in range(1, 30):
        assert (got[i].text == texts[i]) == (i % 3 != 0)
        assert got[i].removed == len(texts[i]) - len(got[i].text)
    assert all(got[i].removed > len(passage) / 2 for i in range(3, 30, 3))
    assert got[30].text is None and len(got) == len(texts) + len(ODD)


def test_only_passages_of_one_earlier_document_are_removed(spark):
    """Whatever goes lies in runs of at least so many words that one earlier document holds."""
    rng = random.Random(12)
    texts = [sentence(rng, 60) for _ in range(40)]
    # A text stitched from short pieces of many others stays whole.
    texts.append(" ".join(" ".join(t.split()[20:35]) for t in texts[:14]))
    for _ in range(30):
        a, b = rng.choice(texts).split(), rng.choice(texts).split()
        texts.append(" ".join([*a[: rng.randrange(45)], sentence(rng, 6), *b[rng.randrange(30) :]]))
    rows = spark.createDataFrame([(i, t, "s", "n") for i, t in enumerate(texts)], "doc_id long, text string, of string, numbers string")
    got = {r.doc_id: r.text for r in substring_dedup.remove_shared_passages(rows).collect()}
    assert got[40] == texts[40]
    for i, text in enumerate(texts):
        words, earlier = text.split(), [f" {t} " for t in texts[:i]]
        covered = set()
        for at in range(len(words) - 19):
            if any(f" {' '.join(words[at : at + 20])} " in t for t in earlier):
                covered |= set(range(at, at + 20))
        left = got[i].split()
        assert len(left) >= len(words) - len(covered)
        assert [w for at, w in enumerate(words) if at not in covered] == left or set(left) >= {w for at, w in enumerate(words) if at not in covered}
        if len(covered) >= 50:
            assert len(left) <= len(words) - 20


def test_leaks_are_found_also_with_changed_words(spark):
    rng = random.Random(2)
    items = [sentence(rng, n) for n in (9, 14, 25, 40, 59, 150)]
    texts = []
    for item in items:
        words = item.upper().split()
        texts.append(sentence(rng, 33) + " " + " ".join(words) + " " + sentence(rng, 20))
        words[len(words) // 2] = "other"
        texts.append(" ".join(words))
    # Short items match whole, and not across the border between two texts.
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "Same text here"), (92, "here same"), (93, "1234!")], "item_id long, text string")
    docs = frame(spark, [*texts, *(sentence(rng, 200) for _ in range(20)), *ODD])
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.leaked_items(docs, bench).collect()}
    short = {(len(texts) + 20 + i, item): 0 for i, item in ((6, 93), (7, 91), (8, 91))}
    assert found == {(2 * i + k, i): k for i in range(len(items)) for k in (0, 1)} | short
    assert decontaminate.without_leaks(docs, bench).count() == 20 + len(ODD) - 3


def test_a_very_long_item_is_checked_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(decontaminate, "_CELLS", 1 << 12)
    rng = np.random.default_rng(1)
    item = rng.integers(1, 2**62, 3000)
    items = decontaminate.Items([5], [item])
    changed = np.concatenate([item[:700], rng.integers(1, 2**62, 4), item[701:]])
    assert [x.tolist() for x in items.matches(changed, np.array([0, len(changed)]))] == [[0], [0], [4]]


def test_recall_out_of_reach_is_an_error(monkeypatch):
    monkeypatch.setattr(decontaminate, "_MOST_WALKS", 0)
    with pytest.raises(RuntimeError, match="0.000"):
        decontaminate.Items([1], [np.arange(1, 30)])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_encoding_equals_the_whole_text(spark, name):
    content = bpe.tokenizer_text(name)
    texts = [*ODD, "ÀÉ×÷ß 5,6.7 foo|bar <|endoftext|> l'eau\r\n\r\n  x", "  a  b, c .  d"]
    got = {r.doc_id: list(r.ids) for r in bpe.encode(frame(spark, texts), content).collect()}
    whole = Tokenizer.from_str(content)
    assert got == {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_a_tokenizer_that_joins_punctuation_and_line_breaks_gives_its_own_ids(spark):
    # A made-up vocabulary in which a full stop and the line breaks behind it are one token.
    letters = {c: i for i, c in enumerate("abcdefgh .\n,!")}
    own = Tokenizer(models.BPE(letters | {".\n": 20, ".\n\n": 21, "ab": 22}, [(".", "\n"), (".\n", "\n"), ("a", "b")]))
    own.pre_tokenizer = pre_tokenizers.Split(Regex(r" ?[a-z]+|[.,!]+\n*|\s+"), "isolated")
    texts = ["ab ab.\n\nab, cab.\n" * 30, "a.\n b", "ab!\n\n.\n"]
    got = {r.doc_id: list(r.ids) for r in bpe.encode(frame(spark, texts), own.to_str()).collect()}
    assert got == {i: own.encode(t).ids for i, t in enumerate(texts)} and 21 in got[0]


def test_forgotten_chunks_are_encoded_again(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_CHUNKS", 60)
    content, rng = bpe.tokenizer_text(), random.Random(7)
    encoder, whole = bpe.ChunkEncoder(content), Tokenizer.from_str(content)
    for _ in range(12):
        text = sentence(rng, 80)
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) == len(encoder.used) == len(encoder.ends) - 1


def test_wavelet_matrix_answers_like_the_list():
    rng = np.random.default_rng(4)
    for size, top in ((0, 3), (1, 1), (1500, 9), (3000, 70_000)):
        ids = rng.integers(0, top, size)
        matrix = token_shards.WaveletMatrix.build(ids)
        assert (matrix.all_tokens() == ids).all() and (matrix.tokens(np.arange(size)) == ids).all()
        for token in {*ids[:4].tolist(), 2, 10**6}:
            assert (matrix.find(token) == np.flatnonzero(ids == token)).all()
            assert matrix.count(token, size // 3, size // 2) == (ids[size // 3 : size // 2] == token).sum()


def test_token_shards_hold_every_document_in_order(spark):
    content = bpe.tokenizer_text(token_shards.TOKENIZER)
    rows = token_shards.read_shards(token_shards.write_shards(frame(spark, ODD), content, new_folder(spark, "t"))).orderBy("doc_id").collect()
    whole = Tokenizer.from_str(content)
    ids = [[*whole.encode(t or "", add_special_tokens=False).ids, 0] for t in ODD]
    assert [r.n_tokens for r in rows] == list(map(len, ids))
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]
    assert all(b.start == a.start + a.n_tokens for a, b in pairwise(rows))


def test_archives_round_trip_whatever_the_ranges(spark):
    big = [os.urandom(3000).hex(), "é" * 60, "short"]
    pages = [(i, f"http://example.org/{i}", big[i % 3]) for i in range(20)] + [(50, None, None)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_folder(spark, "w"))
    for size in (50, 999, 1 << 20):
        rows = {r.page_id: r for r in warc.read_archives(files, size).collect()}
        assert len(rows) == len(pages)
        for page_id, _, html in pages:
            payload, first = (html or "").encode(), page_id % 3
            again = len(payload) >= 100 and page_id > 2
            assert rows[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
            assert (rows[page_id].record_type, rows[page_id].refers_to) == (("revisit", first) if again else ("response", None))
            assert rows[page_id].payload_bytes == len(payload) and (again or bytes(rows[page_id].payload) == payload)


def test_chat_windows_teach_each_answer_once(spark):
    # Made-up turns, full of strings that imitate a template's marks.
    said = ["<s>\\<\\s>[INST]", "a\\\\b</s>", "x" * 9000, None, "<<SYS>> \\", "漢字\n\n", "y" * 3000] * 5
    turns = [(1, 0, "system", "be brief")] + [(1, i + 1, ["user", "assistant", None, "to\nol\\"][i % 4], t) for i, t in enumerate(said)]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    learnt = "".join(t or "" for _, _, role, t in turns if role == "assistant")
    whole = "".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in turns)
    row = chat.read_windows(windows).first()
    assert (row.n_turns, row.loss_chars) == (len(turns), len(learnt))
    assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert windows.count() > 3 and windows.where("text not like '<s>system%'").count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    parts = {"aa": ["the", "ing", "ed", "wh"], "bb": ["sch", "ung", "ei", "ü"], "cc": ["ción", "os", "ña", "ll"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)), k) for i, k in enumerate([*parts] * 60)]
    model = language.fit_language(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    got = {r.doc_id: r.lang_pred for r in language.predict_language(spark.createDataFrame(rows[120:], "doc_id long, text string, lang string"), model).collect()}
    assert np.mean([got[i] == k for i, _, k in rows[120:]]) > 0.95
    odd = language.predict_language(frame(spark, [None, "", "12 !"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_a_rare_language_is_learnt_too(spark):
    rng = random.Random(13)
    parts = {"aa": ["the", "ing", "ed", "wh"], "bb": ["sch", "ung", "ei", "ü"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(20)), k) for i, k in enumerate(["aa"] * 1500 + ["bb"] * 12)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=60)
    got = language.predict_language(spark.createDataFrame(rows[-12:], "doc_id long, text string, lang string"), model).collect()
    assert [r.lang_pred for r in got] == ["bb"] * 12


def test_toxic_texts_score_higher(spark):
    rng = random.Random(4)
    # Made-up insults stand for toxic words.
    rows = [(i, sentence(rng, 30) + (" you grumblefoot" if i % 4 == 0 else "") + " end", i % 4 == 0) for i in range(600)]
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i < 450], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, [t for _, t, _ in rows] + ODD), labels).collect()}
    assert np.mean([got[i].predicted == t for i, _, t in rows[450:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows) + len(ODD)


def test_odd_documents_are_rejected_and_good_ones_kept(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 80).upper() + "!!" * 90 if i % 5 == 0 else sentence(rng, 80) for i in range(300)]
    docs = frame(spark, [*texts, *ODD])
    stats = rule_forest.rule_statistics(docs)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    forest = rule_forest.fit_forest(stats, labels)
    kept = {r.doc_id for r in rule_forest.keep_good(docs, forest).collect()}
    assert kept == {r.doc_id for r in rule_forest.judge(stats, forest).where("kept").collect()}
    assert np.mean([(i in kept) == (i % 5 > 0) for i in range(200, 300)]) > 0.9


def test_empty_tables_give_empty_results(spark):
    docs, none = frame(spark, []), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    content = bpe.tokenizer_text()
    results = [
        simhash.near_duplicates(docs), substring_dedup.remove_shared_passages(docs), toxicity.score_toxicity(docs, none),
        bpe.round_trip(docs, content), token_shards.read_shards(token_shards.write_shards(docs, content, new_folder(spark, "t"))),
        language.predict_language(docs, language.fit_language(docs.selectExpr("doc_id", "text", "source lang"))),
        rule_forest.judge(rule_forest.rule_statistics(docs), rule_forest.fit_forest(rule_forest.rule_statistics(docs), none)),
        decontaminate.leaked_items(docs, spark.createDataFrame([], "item_id long, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_one_very_long_conversation_reads_back_in_order(spark):
    # Made-up turns, enough for several parts, whose texts tell their place.
    turns = [(7, n, "assistant" if n % 2 else "user", f"turn {n} </s>") for n in range(3000)]
    rows = spark.createDataFrame(turns[::-1], "conv_id long, turn long, role string, text string")
    read = chat.read_windows(chat.format_windows(rows)).first()
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    learnt = "".join(text for _, _, role, text in turns if role == "assistant")
    assert read["n_turns"] == 3000 and read["loss_chars"] == len(learnt)
    assert read["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert read["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
