"""Operators over documents against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from patronage.llm import (
    bpe,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
)
from llm.texts import SCHEMA, corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_of(sets: dict, linked) -> dict:
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and linked(sets[i], sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("percent", [60, 85])
def test_near_duplicates_match_all_pairs(documents, rows, nothing, percent):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = {}
    for i, text, *_ in rows:
        found = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    want = groups_of(sets, lambda x, y: x and y and 100 * len(x & y) >= percent * len(x | y))
    got = near_duplicates.link_duplicates(documents, percent=percent).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, len(sets[i]), want[i], want[i] == i) for i in sets)
    assert near_duplicates.link_duplicates(nothing).count() == 0


@pytest.mark.parametrize("percent", [50, 80])
def test_pairs_at_the_threshold_are_found(spark, percent):
    # Each pair shares exactly this part of its shingles: 400 of 800, or 640 of 800.
    both, own = 8 * percent, (800 - 8 * percent) // 2
    rows = []
    for pair in range(150):
        shared = " ".join(f"s{pair}x{i}" for i in range(both + 4))
        for side in (0, 1):
            rows.append((2 * pair + side, shared + "".join(f" o{pair}y{side}z{i}" for i in range(own))))
    got = near_duplicates.link_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(300)}


def test_rows_without_an_id_or_repeated_are_kept_apart_from_links(spark):
    text = "these six words are the same"
    rows = [(None, text), (4, text), (4, text), (9, text)]
    got = near_duplicates.link_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got.collect()) == [
        (0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]


@pytest.mark.parametrize("at_once", [50_000, 1])
def test_repeated_passages_match_window_counts(documents, rows, nothing, at_once):
    size, texts = repeated_passages.PASSAGE, {r[0]: (r[1] or "").encode() for r in rows}
    windows = Counter(t[s:s + size] for t in texts.values() for s in range(len(t) - size + 1))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(
        documents, at_once=at_once).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        covered = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - size + 1):
            if windows[text[s:s + size]] > 1:
                covered[s:s + size] = True
        kept = bytes(b for b, gone in zip(text, covered) if not gone)
        assert (bytes(got[i].kept), got[i].n_removed) == (kept, len(text) - len(kept)), i
        assert len(got[i].spans) == int((np.diff(np.r_[0, covered.astype(int)]) == 1).sum())
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_line_runs_lose_all_but_their_first_copy(documents, rows, nothing):
    lines = {r[0]: (r[1] or "").split("\n") for r in rows}
    runs = defaultdict(list)
    for i, own in lines.items():
        for a in range(len(own)):
            for b in range(a, len(own)):
                if own[a].strip() and own[b].strip() and sum(len(WORD.findall(x)) for x in own[a:b + 1]) >= 50:
                    runs["\n".join(x for x in own[a:b + 1] if WORD.search(x))].append((i, a, b))
    cut = defaultdict(set)
    for places in runs.values():
        for i, a, b in sorted(places)[1:]:
            cut[i].update(range(a, b + 1))
    assert cut
    got = line_dedup.drop_repeated_lines(documents)
    assert got.columns == [*documents.columns, "n_lines", "n_cut_lines"]
    for r in got.collect():
        want = "\n".join(x for at, x in enumerate(lines[r.doc_id]) if at not in cut[r.doc_id])
        assert (r.text or "", r.n_cut_lines) == (want, len(cut[r.doc_id])), r.doc_id
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_tokens_equal_the_tokenizers_library(documents, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    coder = bpe.CorpusTokenizer(documents.sparkSession, path).learn_words(documents, n=50)
    got = documents.select("doc_id", coder.round_trip("text").alias("t")).selectExpr("doc_id", "t.ids", "t.text AS back")
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got.collect():
        want = reference.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.back == texts[r.doc_id]
    assert bpe.encode_texts(nothing, path).count() == 0


def test_lexicon_finds_its_words_and_no_others():
    entries = {w.encode(): w.upper().encode() for w in ["a", "tap", "taps", "top", "tops", "é", "stop"]}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(entries))
    assert all(lexicon.get(w) == out for w, out in entries.items())
    assert [lexicon.get(w) for w in (b"", b"t", b"tapss", b"xa")] == [None] * 4


def test_text_measures_match_plain_python(documents, rows):
    got = {r.doc_id: r for r in quality.score_quality(documents).collect()}
    for i, text, *_ in rows:
        text = text or ""
        found = WORD.findall(text)
        count = Counter(tuple(found[k:k + 8]) for k in range(len(found) - 7))
        inside = {k + j for k in range(len(found) - 7) if count[tuple(found[k:k + 8])] > 1 for j in range(8)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(full) - len(set(full)), len(inside))
        assert r.base_failed == (len(found) < 20 or 100 * len(inside) > 30 * len(found))
        assert not (r.base_failed and r.kept)


def test_votes_find_junk_that_no_single_rule_settles(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = quality.document_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id").filter("not base_failed")
    counts = {(r["quality"], r["kept"]): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    share = lambda q: counts.get((q, True), 0) / (counts.get((q, True), 0) + counts.get((q, False), 0))
    assert share(1) > 0.98 and share(0) < 0.1


def test_mix_meets_the_weights_and_passes_shortages_to_siblings(spark):
    rows = [(i, "a", "en", "x" if i % 2 else "y", 10) for i in range(4000)]
    rows += [(i, "b", "en", "z", 10) for i in range(4000, 4100)] + [(i, "b", "de", "z", 10) for i in range(5000, 9000)]
    docs = spark.createDataFrame([*rows, (1, None, None, None, None)], "doc_id long, d string, l string, s string, n long")
    draw = lambda **more: mixing.mix_sources(docs, levels=["d", "l", "s"], weights=({}, {}, {"x": 3.0}),
                                             tokens="n", share=0.5, **more)
    mixed = draw()
    sums = {(r.d, r.l, r.s): r.t for r in mixed.groupBy("d", "l", "s").agg({"n": "sum"}).toDF("d", "l", "s", "t").collect()}
    budget = 81000 / 2
    # b/en holds 1000 tokens and is read twice; b/de takes over what it lacks.
    assert sums[("b", "en", "z")] == 2000
    assert sums[("b", "de", "z")] == pytest.approx(budget / 2 - 2000, abs=10)
    assert sums[("a", "en", "x")] == pytest.approx(budget / 2 * 0.75, abs=10)
    assert sums[("a", "en", "y")] == pytest.approx(budget / 2 * 0.25, abs=10)
    assert sorted(mixed.collect()) == sorted(draw().collect())
    assert sorted(mixed.collect()) != sorted(draw(seed=2).collect())
    assert mixing.mix_sources(docs.limit(0), levels=["d", "l", "s"], weights=({}, {}, {}), tokens="n").count() == 0


def test_shards_keep_their_limit_even_for_repeated_rows(spark):
    rows = [(i, 100) for i in range(3000)] + [(7, 100)] * 1500 + [(8, 9000), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, n long")
    got = sharding.assign_shards(table, key=["doc_id"], size="n", limit=5000)
    assert sorted(tuple(r)[:2] for r in got.fillna(-1).collect()) == sorted((a if a is not None else -1, b if b is not None else -1) for a, b in rows)
    by_shard = got.selectExpr("shard", "coalesce(n, 0) n").groupBy("shard").agg({"n": "sum"})
    sizes = {r[0]: r[1] for r in by_shard.collect()}
    assert sorted(sizes.values())[-1] == 9000 and sorted(sizes.values())[-2] <= 5000
    assert sharding.assign_shards(table.limit(0), key=["doc_id"], size="n").count() == 0


def test_digest_query_covers_every_document(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = bpe.document_tokens(spark, folder).collect()
    assert {r.doc_id: r.decoded_sha256 for r in got} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
