"""Benchmark passages found by index against a plain search."""

import random
import re

import numpy as np
import pytest

from cellarflow.llm import decontamination
from cellarflow.llm.word_index import WordIndex


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text, items):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        for i in range(max(1, len(item) - 9) if item else 0):
            window = item[i : i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    names.add(str(name))
    return len(words), sorted(hit), sorted(names)


def _sample(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "É", "x9", "日本", "the", "of", "Zu"]
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([3, 9, 10, 14, 30]))) for i in range(12)] + [(3, "the of"), (50, "?!"), (51, None), (None, "a b"), (9, "")]
    texts = [say(rng.randint(0, 60)) for _ in range(60)]
    texts += [f"{say(5)} new {items[k][1].upper()} {say(4)}" for k in range(12)]
    texts += [None, "", " - ", "the", texts[0], texts[0], " ".join(["the of"] * 300), items[2][1]]
    return items, texts


@pytest.mark.parametrize("at_once", [50_000_000, 150])
def test_passages_equal_a_plain_search(spark, at_once):
    items, texts = _sample(3)
    docs = spark.createDataFrame([(None if i == 5 else i - i % 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [(n, t) for n, t in items if n is not None]
    found = decontamination.benchmark_passages(docs, benchmark, characters_at_once=at_once).collect()
    got = sorted((str(r.doc_id), r.n_words, [w for s in r.spans for w in range(s.start, s.end)], r["items"]) for r in found)
    assert got == sorted((str(None if i == 5 else i - i % 2), *_expected(t, named)) for i, t in enumerate(texts))
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans) for r in decontamination.benchmark_passages(docs, benchmark).collect()] == [(2, [])]
    assert decontamination.benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    items, texts = _sample(8)
    monkeypatch.setattr(decontamination, "_PIECE", 7)
    named = [(str(n), t) for n, t in items if n is not None and t]
    counts, spans, names = decontamination.search_shard([t or "" for t in texts], decontamination.Phrases.of(named))
    for text, count, found, held in zip(texts, counts, spans, names):
        assert (count, [w for a, b in found for w in range(a, b)], sorted(held)) == _expected(text, named)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 4, 3000)
    phrases = np.full((40, 5), -1)
    for row, size in zip(phrases, rng.integers(1, 6, 40)):
        row[5 - size :] = rng.integers(1, 5, size)
    phrases = np.unique(phrases, axis=0)
    found = sorted(zip(*(part.tolist() for part in WordIndex(text).find(phrases))))
    plain = [(n, i) for n, p in enumerate(phrases) for i in range(len(text)) if (q := p[p >= 0]).tolist() == text[i : i + len(q)].tolist()]
    assert found == sorted(plain)


def test_passages_are_taken_out():
    assert decontamination.without_spans("One, two three. Four!", [(1, 3)]) == "One, . Four!"
