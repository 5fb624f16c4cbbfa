"""Secret scans: strings that look like credentials, with false findings removed by a random forest."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus

# Long strings; parts joined by dots are one string, as in web tokens.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=-]{16,}(?:\.[A-Za-z0-9+/_=-]{16,})*")
HINT = re.compile(r"(?i)(key|token|secret|passw|auth|credential|bearer)")
# What is assigned to a credential's name or stands in quotes after it. Only the name is consumed, as the value may be a name itself.
# An unquoted value ends where the next credential is assigned, so that values do not contain each other.
NEXT = HINT.pattern.removeprefix("(?i)") + r"""[\w.-]{0,40}["'\]]{0,2}[=:]"""
VALUE = re.compile(HINT.pattern + r"""(?=[\w.-]{0,40}(?:(?:["'\]]{0,2}\s{0,5}[=:]+>?\s{0,5}|\s{1,5})(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)')"""
                   r"""|["'\]]{0,2}\s{0,5}[=:]+>?\s{0,5}((?!""" + NEXT + r""")[^\s"'=:>;,&](?:(?!""" + NEXT + r""")[^\s"';,&])*)))""")
FEATURES = ["length", "digits", "turns", "variety", "known", "path", "hint", "assigned"]
CONTEXT = 40


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def places(text: str) -> dict[tuple[int, int], bool]:
    """Start and end of all candidates, and whether each is the value of a credential's name.

    A long string that overlaps such a value is the same finding, unless the value is a text of several words.
    """
    values = {m.span(m.lastindex) for m in VALUE.finditer(text)}
    covered = bytearray(len(text)) if values else b""
    for a, b in values:
        if not re.search(r"\s", text[a:b]):
            covered[a:b] = b"\1" * (b - a)
    strings = {m.span() for m in CANDIDATE.finditer(text) if 1 not in covered[m.start():m.end()]}
    return {span: span in values for span in sorted(values | strings)}


def findings(text: str | None) -> list[dict]:
    """All long unbroken strings of a whole text and all values of credentials' names, with the features the forest uses.

    ``turns`` is the share of neighbouring characters of different kinds,
    ``known`` the share of the string's three-letter parts that the text's other
    words have, ``hint`` whether a word such as "token" stands before it and
    ``assigned`` whether it is a quoted or assigned value.
    """
    text = text or ""
    matches = places(text)
    if not matches:
        return []
    low = text.lower()
    parts = Counter(low[i:i + 3] for i in range(len(low) - 2))
    own: Counter = Counter()
    for start, stop in matches:
        own.update(low[i:i + 3] for i in range(start, stop - 2))
    out = []
    for (start, stop), named in matches.items():
        s, before = text[start:stop], text[max(0, start - CONTEXT):start]
        kinds = [_kind(c) for c in s]
        trigrams = [low[i:i + 3] for i in range(start, stop - 2)]
        out.append({
            "start": start, "stop": stop, "length": float(min(len(s), 200)), "digits": kinds.count(0) / len(s),
            "turns": sum(a != b for a, b in zip(kinds, kinds[1:])) / max(len(s) - 1, 1), "variety": len(set(s)) / min(len(s), 64),
            "known": sum(parts[t] > own[t] for t in trigrams) / max(len(trigrams), 1), "path": float(s.count("/") > 1),
            "hint": float(named or bool(HINT.search(before))), "assigned": float(named or bool(re.search(r"""[=:]\s*["']?$""", before)))})
    return out


def find_strings(text: Column) -> Column:
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(findings)

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(find, f"array<struct<start: int, stop: int, {', '.join(f'{f}: double' for f in FEATURES)}>>")(text)


def provisional_labels(found: DataFrame) -> DataFrame:
    """Label clear cases where no reviewed findings exist: 1 for mixed values assigned to a credential's name, 0 for
    plain words, numbers and paths that are not, and for words that the text also has elsewhere. The rest stays without a label and out of training."""
    secret = (F.col("hint") + F.col("assigned") == 2) & (F.col("digits") > 0) & (F.col("digits") < 1)
    plain = (F.col("assigned") == 0) & (F.col("digits").isin(0.0, 1.0) | (F.col("path") == 1))
    word = (F.col("digits") == 0) & (F.col("turns") == 0) & (F.col("known") == 1)
    return found.withColumn("label", F.when(secret, 1.0).when(plain | word, 0.0)).where("label is not null")


def train_forest(labelled: DataFrame, max_rows: int = 20_000, trees: int = 30, seed: int = 7) -> RandomForestClassificationModel | None:
    """A random forest from findings with their features and a ``label`` (1: a secret, 0: a false finding).

    Of each label at most ``max_rows`` findings are used, those with the lowest
    hash of all their columns: a sample that does not depend on the partitions.
    Without findings of both labels there is nothing to learn, and the result is None.
    """
    order = F.xxhash64(*labelled.columns)
    sample = checkpoint(labelled.where("label = 1").orderBy(order).limit(max_rows).union(
        labelled.where("label = 0").orderBy(order).limit(max_rows)).select("label", *FEATURES))
    if sample.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed).fit(rows)


def remove_false_findings(found: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """Findings that the forest takes for secrets, with their ``probability``; without a forest, all of them."""
    if forest is None:
        return found.withColumn("probability", F.lit(1.0))
    judged = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return (judged.withColumn("p", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction").withColumnRenamed("p", "probability")
            .where(F.col("probability") >= least))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: document, place (code points, end exclusive) and probability."""
    found = checkpoint(read_corpus(spark, data_dir).select("doc_id", F.explode(find_strings(F.col("text"))).alias("f"))
                       .select("doc_id", "f.*"))
    return remove_false_findings(found, train_forest(provisional_labels(found))).select("doc_id", "start", "stop", "probability")
