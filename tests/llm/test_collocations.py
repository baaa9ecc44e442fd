"""Collocations against counting every word sequence in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from reelstats.llm import queries
from reelstats.llm.collocations import collocations

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, at_least, kept_percent, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LETTERS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(zip(*[words[i:] for i in range(size)]))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= at_least}
        around = Counter()
        for p, a in frequent.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        found = []
        for p, a in frequent.items():
            if len(p) > 1 and 100 * around[p] < kept_percent * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up_rows():
    """Texts of a few words, so that phrases recur, with odd separators, nulls, repeated rows and one long text."""
    draw = random.Random(5)
    words = ["New", "york", "a", "a", "the", "É", "é", "中", "x\x1c", "\x00"]
    gaps = [" ", " ", " ", " ", "\t", "  ", ". ", "\n", "\x0b", "?!"]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(1, 30))) for _ in range(300)]
    texts += [None, "", " .\n", "New york", "New york", "a " * 50_000]
    return [(text, draw.choice(["en", "de", None])) for text in texts]


def test_collocations_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string").repartition(3)
    for at_least, kept, top in ((3, 80, 10_000), (5, 30, 7)):
        found = collocations(docs, at_least=at_least, kept_percent=kept, top=top).collect()
        assert {tuple(r) for r in found} == brute_force(rows, at_least, kept, top)
        assert len(found) == len(set(found)) > 0


def test_small_portions_give_the_same_counts(spark, monkeypatch):
    from reelstats.llm import collocations as module

    rows = made_up_rows()
    numbered = module._Numbers()
    whole = [list(x) for x in module._numbered([(t or "").encode() for t, _ in rows], numbered)]
    parts = [list(x) for x in module._numbered([(t or "").encode() for t, _ in rows], numbered, at_once=10)]
    assert len(whole) == 1 < len(parts)
    assert whole[0] == [n for part in parts for n in part]


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_phrases_of_the_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang").collect()]
    found = queries.phrases(spark, sf0001).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 30, 80, 2000)
    assert found
