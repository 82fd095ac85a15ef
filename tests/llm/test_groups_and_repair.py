"""Near-duplicate vectors, periodic runs and conversation repair against plain Python versions."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from patronage.llm import conversation_repair, near_duplicates, periodic_runs, vector_duplicates


def smallest_reachable(links: np.ndarray) -> np.ndarray:
    label = np.arange(len(links))
    while True:
        least = np.array([label[row].min() for row in links])
        if (least == label).all():
            return label
        label = least


@pytest.mark.parametrize("block", [2048, 8])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 48))
    table = np.concatenate([rng.normal(size=(60, 48)), np.repeat(centres[:1], 15, axis=0),
                            centres[rng.integers(0, 20, 80)] + rng.normal(size=(80, 48)) * 0.2])
    odd = [None, [], [0.0] * 48, [None] + [1.0] * 47, [float("nan")] * 48, [float("inf")] + [1.0] * 47]
    rows = [(i * 2, v.tolist(), "mine") for i, v in enumerate(table)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    got = vector_duplicates.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept string")).collect()
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, True)
    label = smallest_reachable(links)
    want = {2 * i: (int(links[i].sum()) - 1, 2 * int(label[i]), label[i] == i) for i in range(len(table))}
    want |= {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want


def test_vectors_of_an_empty_table(spark):
    assert vector_duplicates.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_groups_left_apart_are_compared_in_blocks(spark, monkeypatch):
    # The document with the smallest id is far from all others, which form a chain.
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = [f"w{i}" for i in range(200)]
    edited = lambda at: " ".join(words[:at] + ["new"] * 4 + words[at + 4:])
    texts = [" ".join(words[:150] + [f"other{i}" for i in range(50)])] + [edited(at) for at in range(5, 195, 8)]
    got = near_duplicates.link_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    links = np.array([[100 * len(x & y) >= 85 * len(x | y) for y in sets] for x in sets])
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == smallest_reachable(links).tolist()


def runs_by_hand(words: list[str], shortest: int, exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            end = at + period
            shorter = any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period))
            if end - start >= max(shortest, exponent * period) and not shorter:
                found.append((start, end - start, period))
            at = max(at, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 5)):
            root = rng.choices("ab" if rng.random() < 0.6 else "abcdef", k=rng.randint(1, 6))
            words += (root * rng.randint(1, 9))[:rng.randint(1, 50)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += [None, "", " \n", "é " * 40, "one two " * 3000, texts[0]]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.find_runs(table).collect()}
    assert len(got) == len(texts)
    for at, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_hand(words, 6, 4) if len(words) < 2000 else [(0, 6000, 2)]
        assert [tuple(r) for r in got[at].runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[at].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(table.limit(0)).count() == 0


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple:
    """Uniform-cost search over all edits, ties by their letters."""
    after = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    seen, faults = set(), []
    for role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in (0, 3):
            digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
            return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, digest
        if (at, state) in done:
            continue
        done.add((at, state))
        fresh = [(r, after[r[0]][state]) for r in ("user", "assistant") if state in after[r[0]]]
        steps = [(2, "I", at, to, (role, "")) for role, to in fresh]
        if at < len(turns):
            role, text = turns[at]
            steps.append((3, "D", at + 1, state, None))
            if faults[at] in ("", "truncated"):
                extra = int(faults[at] == "truncated")
                steps += [(2 + extra, "R", at + 1, to, (name, text)) for name, to in fresh]
                if state in after.get(role[:1], {}):
                    steps.append((extra, "K", at + 1, after[role[:1]][state], (role, text)))
        for price, letter, to, state_after, turn in steps:
            heapq.heappush(queue, (cost + price, audit + letter, to, state_after, out + ((turn,) if turn else ())))


@pytest.mark.parametrize("part", [2048, 2])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, part):
    monkeypatch.setattr(conversation_repair, "PART", part)
    rng = random.Random(5)
    # Made-up chats with every kind of damage.
    chats = {conv: [(turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                     rng.choice(["Hello.", "And then", "Why?", "", " \n", "So it goes!", f"No {rng.random()}."]))
                    for turn in range(rng.randint(1, 12))] for conv in range(60)}
    rows = [(conv, turn, role, text, "x") for conv, turns in chats.items() for turn, role, text in turns]
    rng.shuffle(rows)
    rows += [(100, None, None, None, "x"), (101, None, "user", "Hi.", "x"), (101, 7, "assistant", "Yes.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(table).collect()}
    chats |= {100: [(0, "", "")], 101: [(0, "user", "Hi."), (7, "assistant", "Yes.")]}
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        r = got[conv]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) == cheapest_repair(
            [turn[1:] for turn in turns])
        roles = [turn[1][:1] for turn in turns]
        assert r.illegal == sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:])) and r.gaps == 0
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0
