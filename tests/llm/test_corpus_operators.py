"""Operators on small tables with nulls, repeats, empty texts and clashing column names."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import (backoff_scores, chat, decontamination, language_id, near_duplicates, packing,
                         quality_rules, secret_scan, sharding, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id long"


def sentence(start, size, step=7):
    return " ".join(f"word{(start * 31 + i * step) % 997}x" for i in range(size))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 200)
    near = base.replace("word38x", "other", 1)
    chain = near.replace("word402x", "another", 1)
    return [(1, base), (2, near), (3, chain), (4, base.upper()), (5, sentence(2, 150)), (6, None), (7, ""),
            (8, "one two"), (9, "one  two"), (10, " \n\t"), (None, base), (12, "a b c d e f g h\n" * 3 + "tail"),
            (5, sentence(2, 150)), (13, "ein Satz ohne Sinn # $ %"), (14, sentence(3, 6000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", "s", None if t is None else len(t), "clash", 0) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_all_pairs(documents, texts, empty):
    sets = {i: shingles(t) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicates(documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    kept = near_duplicates.keep_first_copies(documents)
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i in sets if group[i] == i)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_alike_documents_apart_are_compared_in_tiles(spark):
    ids, longs = list(range(600)), lambda *v: [x - (1 << 64) if x >> 63 else x for x in v]
    import numpy as np
    sets = [np.unique(np.arange(i // 2, i // 2 + 40, dtype=np.uint64) * np.uint64(2654435761)) for i in ids]
    rows = [(i, len(s), near_duplicates.packed_bits(near_duplicates.minima(s << np.uint64(20))).tolist(),
             bytearray(s.tobytes()), 0, i) for i, s in zip(ids, sets)]
    members = spark.createDataFrame(
        rows, "id long, n long, bits array<long>, members binary, cluster long, component long")
    found = {tuple(sorted(r)) for r in near_duplicates.tile_links(members, 85).collect()}
    wanted = {(a, b) for a in ids for b in range(a + 1, min(a + 12, 600))
              if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))}
    assert len(found & wanted) >= 0.99 * len(wanted) and found <= wanted


def test_leaks_survive_replaced_and_inserted_words(spark, empty):
    passage = sentence(50, 40)
    words = passage.split()
    changed = words.copy()
    changed[7] = changed[19] = changed[30] = "changed"
    held = {1: f"before it {passage.upper()} after it", 2: "x " + " ".join(changed),
            3: " ".join(words[:20] + ["put", "in"] + words[20:]), 4: " ".join(words[:12]) + " other words",
            5: sentence(60, 90), 6: None, 7: ""}
    documents = spark.createDataFrame(list(held.items()) + [(1, held[1]), (None, passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, passage), (8, "too short"), (7, None), (None, passage)],
                                      "item_id long, text string")
    leaks = decontamination.find_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(1, 9), (2, 9), (3, 9)]
    rest = decontamination.drop_leaks(documents, benchmark).collect()
    assert Counter(r.doc_id for r in rest) == Counter([4, 5, 6, 7])
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_quality_counts_against_plain_python(documents, texts, empty):
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    for key, text in texts:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = rows[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality_rules.judge_quality(empty).count() == 0


def test_packing_covers_every_document(documents, texts, empty):
    rows = packing.pack_documents(documents, packing.tokenizer_file()).collect()
    assert Counter(r.doc_id for r in rows if r.piece == 0) == Counter(i for i, _ in texts)
    assert max(r.length for r in rows) == 4096 and {r.length for r in rows if r.doc_id in (6, 7)} == {1}
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
        assert sum(parts[-1]) <= 4096
    assert packing.pack_documents(empty, packing.tokenizer_file()).count() == 0


def test_shards_have_gapless_slots(documents, texts, empty):
    rows = sharding.shard_documents(documents, 3).collect()
    for shard in range(3):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows) and len(rows) == len(texts)
    sizes = {r.doc_id: (r["size"], r.text_crc32) for r in rows}
    assert sizes[6] == sizes[7] == (8, 0) and sizes[8][0] == 15
    assert sharding.shard_documents(empty, 3).count() == 0


def test_scores_of_familiar_text_are_higher(documents, texts, empty):
    rows = {r.doc_id: r for r in backoff_scores.score_documents(documents, packing.tokenizer_file()).collect()}
    assert set(rows) == {i for i, _ in texts}
    assert rows[1].mean_score > rows[13].mean_score and rows[6].n_tokens == 1
    assert all(r.log_score <= 0 for r in rows.values())
    assert backoff_scores.score_documents(empty, packing.tokenizer_file()).count() == 0


def test_urls(spark):
    # Made-up addresses.
    cases = [(1, "http://WWW.Example.org/en/12?x", "www.example.org", "/en/12", "example.org/en/1", "block"),
             (2, "https://a.com/fr/b#c", "a.com", "/fr/b", "com/fr/", "allow"),
             (3, "https://a.com/x.org/", "a.com", "/x.org/", None, "allow"),
             (4, "http://casino-win.net/en/1", "casino-win.net", "/en/1", None, "block"),
             (5, "http://a.org", "a.org", "", None, "allow"), (6, "no address", "", "", None, "allow"),
             (7, None, "", "", None, "allow"), (7, None, "", "", None, "allow"),
             (8, "http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow")]
    pages = spark.createDataFrame([(i, url, "clash") for i, url, *_ in cases], "page_id long, url string, host string")
    assert sorted(map(tuple, url_filter.judge_urls(pages).collect()), key=str) == sorted(
        [(i, *rest) for i, _, *rest in cases], key=str)


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Made-up chats: 1 and 2 are snapshots of 3; 4 equals 3; 5 only starts alike.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    rows = [(c, t, *turn) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for t, turn in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "no"), (5, 1, "assistant", "no"), (None, 0, "user", "hi")]
    rows += [(6, t, "user", str(t)) for t in range(300)] + [(7, None, "user", "unnumbered")]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.part, r.turns) for r in chats) == [
        (3, 0, 4), (5, 0, 2), (6, 0, 256), (6, 1, 44), (7, 0, 1)]
    whole = {r.conv_id: r.chat for r in chats if r.part == 0}
    assert whole[5] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert whole[3].endswith("<|im_start|>unknown\nbye<|im_end|>\n")


def test_secrets_are_replaced_and_lengths_follow(spark):
    # The credential is made up for the test.
    rows = [(1, "my password: hunter2-hunter2 ok", "clash", 30), (2, None, "clash", None), (3, "clean", "clash", 99)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long")
    clean = secret_scan.redact_secrets(documents)
    assert clean.columns == documents.columns
    assert sorted(map(tuple, clean.collect())) == [
        (1, "my <secret> ok", "clash", 14), (2, None, "clash", None), (3, "clean", "clash", 99)]


def test_pipeline_on_small_corpus(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    packed = corpus_pipeline.run(spark, small)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0.8 * documents.count() < len(ids) < documents.count()


def test_held_out_accuracy(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    found = language_id.predict_languages(documents, language_id.train(documents)).join(
        documents.select("doc_id", "lang"), "doc_id").where(language_id.held_out(F.col("doc_id")))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
