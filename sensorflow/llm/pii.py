"""Personal data in texts: patterns find candidates, labelers vote on them, a trained classifier decides."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus

# What marks the borders of matches, and what replaces it where a text has it already (private-use characters).
MARK, OTHER = "\ue000", "\ue001"

# In the order of kinds. Possessive and anchored forms of the plain patterns: they match the same
# strings in linear time, also on very long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words that announce each kind of data.
HINTS = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|host|server|address|login|client)\b",
    "card": r"(?i)\b(card|credit|visa|mastercard|payment|account)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|fax|contact)\b",
}
# Given names that are common in the corpus languages; with a family name after it, one is a person's name.
NAMES = ("James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Thomas Sarah "
         "Pierre Marie Jean Nathalie Philippe Isabelle Nicolas Camille Hans Ursula Peter Sabine Wolfgang Petra Stefan Claudia "
         "Antonio Carmen Manuel Ana Francisco Isabel Carlos Pilar").split()
HINTS["name"] = ""  # the list itself announces them
# What the lists and the context propose beyond the plain patterns: digits after a phone word, written-out addresses, listed names.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\x20(\[](?i:at)[\x20)\]]\x20?[A-Za-z0-9-]++"
             r"(?:\x20?[\x20(\[](?i:dot)[\x20)\]]\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?=[0-9(])(?<=\b(?i:phone|tel|telephone|call|mobile|fax|contact)\b[^0-9+(\n]{0,10})"
             r"(?![0-9]++(?:\.[0-9]++){3})[0-9(][0-9\x20()/.-]{4,}[0-9]",
    "name": rf"\b(?:{'|'.join(NAMES)})(?:\x20\p{{Lu}}\.)?(?:\x20\p{{Lu}}[\p{{L}}'-]++){{1,3}}",
}
CONTEXT = 40
# Parts of a text handled at a time: arrays grow within a block only, so the time follows the number of matches.
BLOCK = 512
VOTES = ["v_regex", "v_gazetteer", "v_context"]


def _luhn(digits: Column) -> Column:
    """Whether the sum of the digits, every second one from the right doubled, ends in 0."""
    doubled = lambda x: F.when(x > 4, 2 * x - 9).otherwise(2 * x)
    digit = lambda i: F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda a, i: a + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind in ("email", "name"):
        return F.lit(True)
    if kind == "ip":
        small = lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15)


def _candidates(kind: str, parts: str, rank: int) -> Column:
    """Matches of one kind as structs (start, rank, kind, stop, votes, plain), from the text cut at their borders."""
    shape = f"array<struct<start: int, rank: int, kind: string, stop: int, {', '.join(v + ': boolean' for v in VOTES)}, plain: boolean>>"

    def step(seen: Column, part: Column) -> Column:
        before, after = F.get(parts, seen["i"] - 1), F.get(parts, seen["i"] + 1)
        stop = seen["at"] + F.length(part)
        # A number within a longer token is no phone number or card of its own.
        alone = ~F.right(before, F.lit(1)).rlike(r"[\p{L}\p{N}_]") & ~F.left(after, F.lit(1)).rlike(r"[\p{L}\p{N}_]")
        found = F.struct(seen["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop"),
                         _valid(kind, part).alias("v_regex"), F.right(before, F.lit(CONTEXT)).rlike(HINTS[kind]).alias("v_gazetteer"),
                         alone.alias("v_context"), F.lit(rank < len(PATTERNS)).alias("plain"))
        return F.struct(stop.alias("at"), (seen["i"] + 1).alias("i"),
                        F.when(seen["i"] % 2 == 1, F.concat(seen["all"], F.array(found))).otherwise(seen["all"]).alias("all"))

    block = lambda number: F.slice(F.col(parts), number * BLOCK + 1, BLOCK)
    length = lambda number: F.aggregate(block(number), F.lit(0), lambda n, part: n + F.length(part))
    numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
    # Where each block starts in the text, and the text's end.
    starts = F.aggregate(numbers, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + length(n))))
    found = F.flatten(F.transform(starts, lambda at, n: F.aggregate(
        block(n), F.struct(at.alias("at"), (n * BLOCK).alias("i"), F.array().cast(shape).alias("all")), step)["all"]))
    return F.when(F.size(parts) > 1, found).otherwise(F.array().cast(shape))


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by the array ``candidates``: matches of all patterns and proposals, with the votes of three labelers.

    ``v_regex``: the match passes its kind's checks; ``v_gazetteer``: a word that
    announces the kind stands shortly before; ``v_context``: it is no part of a
    longer token. ``plain`` tells the patterns' matches from proposals. Positions are code points. A null text has none.
    """
    sources = [*PATTERNS.items(), *PROPOSALS.items()]
    clean = F.replace(F.coalesce(text_col, F.lit("")), F.lit(MARK), F.lit(OTHER))
    cut = docs.withColumn("_clean", clean).drop(text_col)
    cut = cut.select("*", *[F.split(F.regexp_replace("_clean", p, f"{MARK}$0{MARK}"), MARK).alias(f"_{i}") for i, (_, p) in enumerate(sources)])
    return cut.withColumn("candidates", F.array_sort(F.concat(*[_candidates(k, f"_{i}", i) for i, (k, _) in enumerate(sources)]))).drop(
        "_clean", *[f"_{i}" for i in range(len(sources))])


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: how likely each pattern is real, and each labeler's two rates.

    The labelers are taken as independent given the truth. It starts from the
    share of votes, so "real" is what most labelers agree on.
    """
    real = votes.mean(axis=1).clip(0.05, 0.95)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(rounds):
        yes, no = counts * real, counts * (1 - real)
        # One imaginary vote for and one against keep the rates off 0 and 1.
        rates = np.array([(w @ votes + 1) / (w.sum() + 2) for w in (yes, no)])
        prior = (yes.sum() + 1) / (counts.sum() + 2)
        score = np.log(prior / (1 - prior)) + votes @ np.log(rates[0] / rates[1]) + (1 - votes) @ np.log((1 - rates[0]) / (1 - rates[1]))
        real = 1 / (1 + np.exp(-score.clip(-30, 30)))
    return real, rates


def train_classifier(x: np.ndarray, real: np.ndarray, counts: np.ndarray, steps: int = 50, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps on patterns with soft labels and counts."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        hessian = (x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(hessian, x.T @ (counts * (real - p)) - ridge * weights)
    return weights


def learn_spans(found: DataFrame) -> dict[str, list[float]]:
    """For each kind, the classifier's weights: constant, one for each vote, and one for long matches.

    Learnt from all candidates, counted by kind, votes and length class: at most
    16 patterns a kind reach the driver, whatever the number of texts.
    """
    c = F.col("c")
    patterns: list[Row] = (found.select(F.explode_outer("candidates").alias("c")).where("c is not null")
                           .groupBy("c.kind", *[f"c.{v}" for v in VOTES], (c.stop - c.start > 12).alias("long"))
                           .count().collect())
    learnt = {}
    for kind in HINTS:
        rows = sorted([r for r in patterns if r["kind"] == kind], key=lambda r: r[1:5])
        if rows:
            votes = np.array([[float(r[v]) for v in VOTES] for r in rows])
            counts = np.array([float(r["count"]) for r in rows])
            real, _ = estimate_reliability(votes, counts)
            x = np.column_stack([np.ones(len(rows)), votes, [float(r["long"]) for r in rows]])
            learnt[kind] = train_classifier(x, real, counts).tolist()
    return learnt


def classify(found: DataFrame, learnt: dict[str, list[float]], least: float = 0.9) -> DataFrame:
    """Add ``base``, the plain patterns' matches that pass their kind's checks, and ``spans``: these and the ones the classifier is sure of."""
    def sure(c: Column) -> Column:
        chosen = F.lit(False)
        for kind, (constant, *weights, long_) in learnt.items():
            score = F.lit(constant) + sum(F.when(c[v], w).otherwise(0.0) for v, w in zip(VOTES, weights))
            score = score + F.when(c["stop"] - c["start"] > 12, long_).otherwise(0.0)
            chosen = F.when(c["kind"] == kind, score >= float(np.log(least / (1 - least)))).otherwise(chosen)
        return chosen

    return (found.withColumn("base", F.filter("candidates", lambda c: c["plain"] & c["v_regex"]))
            .withColumn("spans", F.filter("candidates", lambda c: (c["plain"] & c["v_regex"]) | sure(c))))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda c: F.concat_ws(":", c["kind"], c["start"].cast("string"), c["stop"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many e-mail and IP addresses, cards and phone numbers it has, and where."""
    found = checkpoint(find_candidates(read_corpus(spark, data_dir).select("doc_id", "text")))
    number = lambda k: F.size(F.filter("base", lambda c: c["kind"] == k)).cast("long").alias(f"n_{k}")
    return classify(found, learn_spans(found)).select(
        "doc_id", *[number(k) for k in PATTERNS], F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"))
