"""Collocations compared with a plain count of every phrase."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from tessera.llm import phrases

SCHEMA = "doc_id long, lang string, text string, word string, n long"


def count_plainly(rows, threshold, reported):
    """Every phrase counted in a dictionary, then scored and ranked."""
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        absorbed = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in often.keys() - absorbed:
            score, cut = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def made_up_rows():
    """Few words, so that most phrases repeat; nulls, long texts without a stop, case, tabs and repeated rows."""
    rng = random.Random(4)
    words = ["a", "B", "b", "ça", "Ça", "new", "york", "city", "😀", "x-1"]
    rows = [(i, rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice(" \t  ,.\n") for _ in range(60))) for i in range(80)]
    rows += [(100, "en", None), (101, "en", ""), (102, "fr", " ., \n"), (103, None, "new york city " * 400), (103, None, "new york city " * 400)]
    return rows


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "old", 1) for r in rows], SCHEMA).repartition(5)
    found = sorted(tuple(r) for r in phrases.collocations(docs, reported=30).collect())
    assert found == count_plainly([r[1:] for r in rows], 10, 30)
    assert len(found) > 60


def test_no_words_give_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_survive_the_cuts_of_a_long_text(monkeypatch):
    text = b"one two three four, five six seven " * 5
    whole = next(phrases._word_runs(text, b"en"))
    monkeypatch.setattr("tessera.llm.hashing.BLOCK", 20)
    runs = list(phrases._word_runs(text, b"en"))
    assert len(runs) > 5
    reached = [np.zeros(phrases.PLACES, np.uint8)] * 2

    def occurrences(runs):
        counts = collections.Counter()
        for *_, hashes, piece, old in runs:
            for parts, _ in phrases.active_phrases(hashes, piece, old, reached, 1, 2):
                counts.update(zip(*(p.tolist() for p in parts), strict=True))
        return counts

    assert occurrences(runs) == occurrences([whole])
