"""Phrase mining against a plain-Python version that counts every n-gram."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import phrases
from sensorflow.llm.phrases import WordIds, merge, mine_phrases, pack, permute, tally, tokens, word_id

LOWER = {c: c + 32 for c in range(65, 91)}


def brute(rows, least, top=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * n >= 80 * f[p[i:j]]}
        scored = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(v for p, v in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def texts(seed, n):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(30)] + ["É", "é", "A", "a", "日本", "\x00", "\xa0", "x" * 300]
    out = []
    for _ in range(n):
        row = []
        for _ in range(rng.randrange(60)):
            row.append(rng.choice(["new York City", "of the", rng.choice(words), rng.choice(words)]) + rng.choice(["", "", "", ",", "\t", "\r\n"]))
        out.append((rng.choice(["en", "en", "fr", None, "und"]), " ".join(row)))
    return out + [("en", None), ("en", ""), (None, " . ,,"), ("de", "one two")]


@pytest.mark.parametrize("flush", [2_000_000, 50])
def test_equals_brute_force(spark, monkeypatch, flush):
    monkeypatch.setattr(phrases, "FLUSH", flush)
    rows = texts(3, 150)
    docs = spark.createDataFrame([(lang, text, 0, "x") for lang, text in rows], "lang string, text string, n int, place string")
    for least, top in ((3, 2000), (5, 7)):
        got = sorted(tuple(r) for r in mine_phrases(docs, least=least, top=top).collect())
        assert got == brute(rows, least, top) and got


def test_very_long_text_and_no_text(spark):
    rows = [("en", "to be or not to be, " * 30_000), ("en", "to be")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in mine_phrases(docs).collect()) == brute(rows, 30)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_word_ids_are_the_same_everywhere(spark):
    words = ["a", "é", "日本", "x" * 100]
    found = spark.createDataFrame([(w,) for w in words], "w string").select("w", word_id(2, F.lit("fr"), F.col("w")).alias("id"))
    ids = WordIds(2, "fr")
    assert {r.w: r.id for r in found.collect()} == {w: int(np.uint64(ids[w.encode()]).astype(np.int64)) for w in words}


def test_filters_lose_nothing():
    rng = np.random.default_rng(1)
    for size in (2, 3, 4):
        words = [rng.integers(0, 5, 4000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in range(size)]
        runs = defaultdict(list)
        for part in range(0, 4000, 1000):
            piece = [w[part:part + 1000] for w in words]
            for _, quotient, run in pack(size, *tally([permute(piece), *piece[1:]], None), 4):
                runs[quotient].append(run)
        got = Counter()
        for quotient, parts in runs.items():
            for ids, n in merge(size, quotient, parts, 4, 1)[["ids", "n"]].itertuples(index=False):
                assert tuple(ids) not in got
                got[tuple(ids)] = n
        assert got == Counter(zip(*(w.view(np.int64).tolist() for w in words)))


def test_equal_first_parts_are_told_apart():
    first, rest = np.array([7, 7, 7, 3], np.uint64), np.array([1, 2, 1, 9], np.uint64)
    keys, counts = tally([first, rest], np.array([1, 10, 100, 5]))
    assert list(zip(keys[0].tolist(), keys[1].tolist(), counts.tolist())) == [(3, 9, 5), (7, 1, 101), (7, 2, 10)]


def test_pieces_end_at_signs_only():
    assert tokens("One two.THREE\xa0x\x1cy\t4") == [b"one", b"two", b"\xff", "three\xa0x\x1cy".encode(), b"4", b"\xff"]
