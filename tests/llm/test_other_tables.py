"""URL rules, vector search and token files against plain Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from patronage.llm import suffix_order, token_files, url_filter, vector_search


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1#a": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://example.com/de": ("example.com", "/de", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://a.net/fr/b?c": ("a.net", "/fr/b", "net/fr/", "block"),
        "http://a.org?q=http://b.net/es/": ("a.org", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = spark.createDataFrame([], "url string, bad boolean")
    got = url_filter.filter_urls(pages, known).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == dict(enumerate(urls.values()))


def test_mined_rules_block_combinations_and_spare_their_parts(spark):
    # Made-up labels: only the pair of host and section is bad.
    known = [(f"http://{h}.org/{s}/{i}", h == "pills" and s == "shop")
             for i in range(30) for h in ("pills", "books") for s in ("shop", "news")]
    pages = [(1, "http://pills.org/shop/99"), (2, "http://pills.org/news/99"), (3, "http://books.org/shop/1")]
    got = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                 spark.createDataFrame([*known, (None, True)], "url string, bad boolean"),
                                 min_bad=6, min_confidence=0.9).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow", 3: "allow"}


@pytest.mark.parametrize("others", [0, 20_000])
def test_evidence_for_a_mined_rule_is_the_same_at_every_size(spark, others):
    # Made-up labels: one host has enough bad pages, the other one too few.
    enough = url_filter.MIN_BAD
    known = [(f"http://{host}/{i}", True) for host, n in (("pills.org", enough), ("books.edu", enough - 1))
             for i in range(n)]
    good = spark.range(others).selectExpr("concat('http://site', id % 50, '.info/', id) AS url", "false AS bad")
    pages = [(1, "http://pills.org/99"), (2, "http://books.edu/99")]
    got = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                 spark.createDataFrame(known, "url string, bad boolean").union(good)).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow"}


@pytest.mark.parametrize("block", [16384, 40])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(5)
    table = rng.integers(-3, 4, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [1, None]), (902, [2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.top_k(vectors, vectors.filter("vec_id % 10 = 0"), 5).collect()
    padded = {i: np.pad(v, (0, 6 - len(v))) for i, v in rows if v and None not in v}
    want = []
    for q in (i for i in padded if i % 10 == 0):
        best = sorted((-int(padded[q] @ v), i) for i, v in padded.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_a_repeated_query_is_searched_once(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(6)], "vec_id long, vector array<long>")
    queries = spark.createDataFrame([(9, [1, 0]), (9, [1, 0]), (8, [1, 0]), (8, [-1, 0])], vectors.schema)
    got = vector_search.top_k(vectors, queries, 3).collect()
    assert sorted(tuple(r) for r in got) == [(8, 1, 0, 0), (8, 2, 1, -1), (8, 3, 2, -2),
                                             (9, 1, 5, 5), (9, 2, 4, 4), (9, 3, 3, 3)]


def test_order_of_strings_and_their_prefixes():
    rng = random.Random(3)
    for _ in range(60):
        letters = rng.choice([b"a", b"ab", b"ab\x00"])
        strings = [bytes(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(rng.randint(1, 50))]
        groups = np.array([rng.randrange(3) for _ in strings])
        order, prefixes = suffix_order.deep_shallow_order(groups, strings)
        placed = [(groups[i], strings[i]) for i in order]
        assert placed == sorted(placed) and sorted(order) == list(range(len(strings)))
        for (g, x), (h, y), shared in zip(placed, placed[1:], prefixes[1:]):
            assert shared == (suffix_order.common_prefix(x, y) if g == h else -1)


@pytest.mark.parametrize("block_bytes", [4, 14, 1 << 20])
@pytest.mark.parametrize("in_parts", [True, False])
def test_token_files_of_any_block_size(spark, tmp_path, monkeypatch, block_bytes, in_parts):
    if not in_parts:
        monkeypatch.setattr(token_files, "within_reach", lambda path: False)
    rng = random.Random(8)
    want = set()
    for name in range(3):
        ids = [rng.choice([0, 1, 2, 600]) for _ in range(rng.randint(20, 60))]
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, "<u2").tobytes())
        start = number = 0
        for at, token in enumerate(ids):
            if token == 0:
                want.add((name, number, start, at - start, True))
                start, number = at + 1, number + 1
        if start < len(ids):
            want.add((name, number, start, len(ids) - start, False))
    (tmp_path / "empty.bin").write_bytes(b"")
    got = token_files.count_tokens(spark, str(tmp_path), 0, width=2, block_bytes=block_bytes).collect()
    assert {(int(r.file[-5]), r.document, r.first_token, r.n_tokens, r.ended) for r in got} == want


def test_a_token_file_may_be_longer_than_an_array(spark, tmp_path):
    n_ids, ends = (1 << 29) + 5000, [10, (1 << 29) + 7]
    # The file is mostly a hole, which takes no disk; its name needs escaping in a URI.
    with open(tmp_path / "50% of a#b.bin", "wb") as file:
        file.truncate(4 * n_ids)
        for at in ends:
            file.seek(4 * at)
            file.write((9).to_bytes(4, "little"))
    got = token_files.count_tokens(spark, str(tmp_path), 9, block_bytes=64 << 20).collect()
    assert sorted((r.document, r.first_token, r.n_tokens, r.ended) for r in got) == [
        (0, 0, 10, True), (1, 11, ends[1] - 11, True), (2, ends[1] + 1, n_ids - ends[1] - 1, False)]


def test_a_cut_token_file_is_refused(spark, tmp_path):
    (tmp_path / "odd.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="ends inside a token id"):
        token_files.count_tokens(spark, str(tmp_path), 0, width=2).collect()
