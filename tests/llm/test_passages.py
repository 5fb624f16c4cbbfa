"""Removal of repeated byte strings against a set of all strings."""

import random
from collections import Counter

from sensorflow.llm.passages import remove_repeats


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def check(spark, texts, length=200, **options):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, repeats string")
    got = {r.doc_id: (r.repeats.n_bytes, r.repeats.n_removed, r.repeats.n_spans, bytes(r.repeats.kept))
           for r in remove_repeats(df, length=length, **options).collect()}
    want = brute(texts, length)
    assert len(got) == len(texts)
    for i, expected in enumerate(want):
        assert got[i] == expected, i


def passages(seed, n_docs=40):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    shared = [" ".join(word() for _ in range(rng.randint(20, 120))) for _ in range(8)]
    docs = []
    for _ in range(n_docs):
        parts = []
        for _ in range(rng.randint(1, 4)):
            s = rng.choice(shared)
            a = rng.randrange(len(s) // 2)
            parts += [s[a:a + rng.randint(50, len(s))], " ".join(word() for _ in range(rng.randint(0, 40)))]
        docs.append("".join(parts))
    return docs


def test_shared_passages(spark):
    for seed in (1, 2):
        check(spark, passages(seed))
    check(spark, passages(3), batch=10)


def test_odd_texts(spark):
    long = "".join(random.Random(5).choices("xyz \n", k=30_000))
    check(spark, [None, "", "short", "short", "a" * 450, "ab" * 150, long, long, "x" + long[100:500], "b" * 199, "b" * 200,
                  "c" * 200 + "d" + "c" * 200])
    check(spark, ["only one text, and nothing in it is repeated"])
