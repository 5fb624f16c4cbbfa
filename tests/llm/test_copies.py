"""Near copies against all pairs, and the signature against the similarity it estimates."""

import os
import random
import subprocess
import sys
from collections import Counter

import numpy as np

from sensorflow.llm.copies import bag_minhash, keep_one_copy, mix, near_copies, odd_sketch


def bag(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def alike(a, b):
    common = sum((a & b).values())
    return common / max(1, sum(a.values()) + sum(b.values()) - common)


def test_signature_is_unbiased():
    rng, errors = np.random.default_rng(3), []
    for _ in range(150):
        keys = mix(np.arange(60, dtype=np.uint64) + np.uint64(rng.integers(1 << 40)))
        a, b = rng.integers(0, 20, 60), rng.integers(0, 20, 60)
        b = np.where(rng.random(60) < 0.7, a, b)
        share = (bag_minhash(keys[a > 0], a[a > 0]) == bag_minhash(keys[b > 0], b[b > 0])).mean()
        errors.append(share - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.06


def test_classes_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "w" + str(rng.randrange(3000))
    texts = []
    for edits in (0, 1, 2, 3, 4, 30):
        base = [word() for _ in range(200)]
        for _ in range(12):
            copy = base[:]
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(200)] = word()
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one two", "one two", "One TWO", "x " * 500, "x " * 450]
    bags = [bag(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and ((not bags[i] and not bags[j]) or alike(bags[i], bags[j]) >= 0.8):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.id: (r.class_id, r.keep) for r in near_copies(docs).collect()}
    assert got == {i: (c, c == i) for i, c in enumerate(label)}
    assert sorted(r.doc_id for r in keep_one_copy(docs).collect()) == sorted(set(label))


def test_repeated_rows_and_missing_ids(spark):
    text = "the very same text with more than five words in it"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "another text that nobody else has in here"),
                                  (1, "a second text under the same id as the first")], "doc_id long, text string")
    assert Counter(r.text for r in keep_one_copy(docs).collect()) == Counter({r.text for r in docs.collect()})
    assert near_copies(docs.limit(0)).count() == 0


def test_odd_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        a = np.unique(rng.integers(0, 1 << 32, size, dtype=np.uint32))
        b = np.unique(np.concatenate([a[size // 3:], rng.integers(0, 1 << 32, size // 4, dtype=np.uint32)]))
        differ = sum((x ^ y).bit_count() for x, y in zip(*([v & (1 << 64) - 1 for v in odd_sketch(s)] for s in (a, b))))
        assert differ <= len(np.setxor1d(a, b))
        assert size < 40 or differ > 0


def test_signatures_are_the_same_in_every_process():
    code = "from sensorflow.llm.copies import describe; print(describe('one two three four five six'))"
    seen = {subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONHASHSEED": seed}, capture_output=True, check=True).stdout
            for seed in ("1", "2")}
    assert len(seen) == 1
