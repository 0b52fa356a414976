"""Periodic runs, shared passages and the conversation trie against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricewise.llm import conversation_trie, passage_graph, periodic_runs
from pricewise.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, runs string, kept_text int"  # columns named like those of the results


def _runs(words: list, least: int = 24) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least, 3 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _looping(rng: random.Random, n: int) -> list[str]:
    words = [rng.choice(("a", "b", "Ç", "ab")[: rng.randint(1, 4)]) if n % 2 else str(rng.randrange(999)) for _ in range(n)]
    for _ in range(rng.randint(0, 2) if n > 4 else 0):
        start, period, end = rng.randrange(n), rng.randint(1, 40), rng.randint(1, n)
        for i in range(start + period, end):
            words[i] = words[i - period]
    return words


def test_runs_of_short_texts_with_few_symbols():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(1, 3) for _ in range(rng.randint(0, 40))]
        assert [tuple(run) for run in periodic_runs.find_runs(text).tolist()] == _runs(text, 3)


def test_periodic_runs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", *(" ".join(_looping(rng, rng.randint(0, 160))) for _ in range(150)), "\tx " * 30_000]
    docs = spark.createDataFrame([(i // 2 if i else None, text, "r", 1) for i, text in enumerate(texts)], SCHEMA)
    got = sorted((r["doc_id"] or -1, [tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs.periodic_runs(docs).collect())
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _runs(words) if i < len(texts) - 1 else [(0, 30_000, 1)]
        gone = {word for start, length, period in runs for word in range(start + period, start + length)}
        want.append((i // 2 or -1 if i else -1, runs, " ".join(word for at, word in enumerate(words) if at not in gone)))
    assert got == sorted(want) and sum(len(runs) for _, runs, _ in got) > 15
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def _without_passages(rows: list[tuple], width: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows)):
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        out[doc_id] = len(words), sum(gone), " ".join(word for word, g in zip(words, gone) if not g)
    return out


@pytest.fixture(scope="module")
def sharing():
    """Documents that share passages of 5 to 60 words, some with a changed word, two of them equal and one given twice."""
    rng = random.Random(4)
    words = lambda n: [str(rng.randrange(400)) for _ in range(n)]
    passages = [words(n) for n in (5, 20, 21, 35, 60)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, " ".join(words(4000))), (4, " ".join(["again"] * 90))]
    for i in range(5, 120):
        text = words(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = passage
        rows.append((i, " \n".join(text)))
    return [*rows, (130, rows[60][1]), rows[70]]


@pytest.mark.parametrize("width", [20, 6])
def test_shared_passages(spark, sharing, width):
    docs = spark.createDataFrame([(*row, "r", 1) for row in sharing], SCHEMA).repartition(3)
    got = [(r["doc_id"], (r["n_words"], r["n_removed"], r["kept_text"])) for r in passage_graph.remove_passages(docs, width).collect()]
    want = _without_passages(sharing, width)
    assert len(got) == len(sharing) and all(want[doc_id] == left for doc_id, left in got)
    assert sum(removed for _, removed, _ in want.values()) > 500
    assert passage_graph.remove_passages(docs.limit(0), width).count() == 0


def test_a_span_with_other_words_at_its_source_stays(spark, sharing, monkeypatch):
    find = passage_graph.repeated_spans
    wrong = "doc_id long, start long, words long, from_doc long, from_start long"
    monkeypatch.setattr(passage_graph, "repeated_spans", lambda docs, *rest: find(docs, *rest).union(spark.createDataFrame([(3, 100, 30, 4, 0)], wrong)))
    docs = spark.createDataFrame([(*row, "r", 1) for row in sharing], SCHEMA)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in passage_graph.remove_passages(docs).collect()}
    assert got == _without_passages(sharing, 20)


def test_null_ids_repeat_nothing(spark):
    docs = spark.createDataFrame([(None, "w " * 50), (None, "w " * 50), (1, "x")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in passage_graph.remove_passages(docs).collect()) == [0, 0, 0]


def test_conversation_trie(spark):
    rng = random.Random(6)  # made-up chat turns
    conversations = {i: [(rng.choice(("user", "assistant")), rng.choice(("hi", "é", ""))) for _ in range(rng.randint(0, 4))] for i in range(0, 300, 3)}
    conversations |= {1: [("user", str(i)) for i in range(60)], 2: [("user", str(i)) for i in range(60)], 4: [("user", "0"), ("user", "1")], 5: []}
    rows = [(i, turn, role or None, text or None, "x") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(3)
    turns = conversation_trie.conversation_turns(table)
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in turns.collect()} == {i: t for i, t in conversations.items() if t}
    empty = spark.createDataFrame([(i, None) for i, t in conversations.items() if not t], "conv_id long, turns array<struct<role: string, text: string>>")
    paths = conversation_trie.conversation_paths(turns.union(empty))
    members, ends = defaultdict(list), defaultdict(list)
    for i, turn in conversations.items():
        ends[tuple(turn)].append(i)
        for depth in range(len(turn) + 1):
            members[tuple(turn[:depth])].append(i)
    want, below = [], defaultdict(lambda: [0, 0, 0])
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[node]
        leaves, saved = leaves or 1, saved + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
        want.append((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), children, leaves, saved))
        if node:
            below[node[:-1]] = [a + b for a, b in zip(below[node[:-1]], (1, leaves, saved))]
    got = conversation_trie.prefix_trie(paths, Scratch(spark))
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got.drop("path").collect()) == sorted(want)
    digests = sorted(r["members_sha256"] for r in conversation_trie.member_digests(paths).collect())
    assert digests == sorted(hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for ids in ends.values())
    assert conversation_trie.prefix_trie(paths.where(F.lit(False)), Scratch(spark)).count() == 0
