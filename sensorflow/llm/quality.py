"""Quality rules: fixed limits on a text's statistics, then robust outliers within its language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus, small_side

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
WINDOW = 5

# The statistics compared within a group, and the least spread assumed for each. Clean text may
# have no symbols at all, so that its estimated spread alone would reject a single one.
FEATURES = {"word_length": 0.08, "symbols": 0.1, "capitals": 0.05, "repeats": 0.1}
D = len(FEATURES)
PAIRS = [(i, j) for i in range(D) for j in range(i, D)]
EVERY = "[]"  # the group of all texts


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words which the text holds at least twice."""
    if len(words) <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(codes) - WINDOW + 1 + k]
        windows ^= windows >> np.uint64(29)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words), bool)
    found = np.isin(windows, twice)
    for k in range(WINDOW):
        covered[k:len(found) + k] |= found
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one whole text (null: an empty one)."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (len(words), len(joined.decode()), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(raw) - len(raw.translate(None, CAPITALS)))


def count_text(text: Column) -> Column:
    """The statistics of whole texts, as a struct column."""
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return F.pandas_udf(count, ", ".join(f"{c} long" for c in COUNTS))(text)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def features(c: str) -> list[Column]:
    """The transformed statistics of the struct column ``c``: roots and logarithms even out their skew."""
    n = F.greatest(F.col(f"{c}.n_words"), F.lit(1))
    chars = F.greatest(F.col(f"{c}.word_chars"), F.lit(1))
    return [F.log(chars / n), F.sqrt(F.col(f"{c}.n_symbols") / n), F.sqrt(F.col(f"{c}.n_capitals") / chars),
            F.sqrt(F.col(f"{c}.n_repeat_words") / n)]


def _distance(center: str, inverse: str) -> Column:
    """Squared Mahalanobis distance of the columns x0, x1, ... from a group's estimate."""
    gap = [F.col(f"x{i}") - F.col(center)[i] for i in range(D)]
    return sum(F.col(inverse)[p] * gap[i] * gap[j] * (1 if i == j else 2) for p, (i, j) in enumerate(PAIRS))


def _estimate(cells: pd.DataFrame, share: float) -> tuple[float, np.ndarray, np.ndarray, float]:
    """Count, mean, covariance and determinant of the closest ``share`` of a group, from sums by distance."""
    cells = cells.sort_values("cell")
    n = cells["n"].to_numpy(float)
    # The cell at the border counts in part.
    weight = np.clip((share * n.sum() - (n.cumsum() - n)) / n, 0, 1)
    total = (weight * n).sum()
    mean = np.array([(weight * cells[f"s{i}"]).sum() for i in range(D)]) / total
    cov = np.zeros((D, D))
    for p, (i, j) in enumerate(PAIRS):
        cov[i, j] = cov[j, i] = (weight * cells[f"p{p}"]).sum() / total - mean[i] * mean[j]
    # No direction may be narrower than the least spread of its statistics.
    floor = np.array(list(FEATURES.values()))
    values, vectors = np.linalg.eigh(cov / np.outer(floor, floor))
    cov = (vectors * np.maximum(values, 1)) @ vectors.T * np.outer(floor, floor)
    return n.sum(), mean, cov, float(np.linalg.slogdet(cov)[1])


def fit_groups(stats: DataFrame, share: float = 0.75, steps: int = 12, min_rows: int = 200) -> DataFrame:
    """Minimum-covariance-determinant estimates for each group of ``stats`` (columns grp, x0, x1, ...).

    From the medians and quartiles of a group, each step takes the ``share`` of
    its rows that is closest to the present estimate and estimates anew from
    them, until no determinant falls any more. A step is one aggregation over
    all rows, into sums by group and distance class: at most some hundred rows
    for a group, whatever its size. Groups under ``min_rows`` rows have no estimate,
    except for the group of all texts.
    """
    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(D)]
    floor = list(FEATURES.values())
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(floor[i])) for i in range(D)]
    fitted = (stats.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), *quartiles).where((F.col("n") >= min_rows) | (F.col("grp") == EVERY))
              .select("grp", F.array(*[F.col(f"q{i}")[1] for i in range(D)]).alias("center"),
                      F.array(*[1 / spread[i] ** 2 if i == j else F.lit(0.0) for i, j in PAIRS]).alias("inverse"),
                      F.lit(float("inf")).alias("logdet")))
    shape = "grp string, center array<double>, inverse array<double>, logdet double, gain double"

    def concentrate(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        _, mean, cov, logdet = _estimate(cells, share)
        inverse = np.linalg.inv(cov)
        return pd.DataFrame({"grp": [key[0]], "center": [mean.tolist()], "inverse": [[inverse[p] for p in PAIRS]],
                             "logdet": [logdet], "gain": [float(cells["logdet"].iloc[0]) - logdet]})

    fitted = checkpoint(fitted)
    for _ in range(steps):
        near = stats.join(small_side(fitted), "grp").withColumn("d", _distance("center", "inverse"))
        cells = near.groupBy("grp", F.floor(F.log2(F.col("d") + 1e-3) * 16).alias("cell")).agg(
            F.count(F.lit(1)).alias("n"), F.first("logdet").alias("logdet"),
            *[F.sum(f"x{i}").alias(f"s{i}") for i in range(D)],
            *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{p}") for p, (i, j) in enumerate(PAIRS)])
        fitted = checkpoint(cells.groupBy("grp").applyInPandas(concentrate, shape))
        if not fitted.where("gain > 0.001").limit(1).count():
            break
    return fitted.select("grp", "center", "inverse")


def _groups(docs: DataFrame, lang: str, source: str) -> tuple[Column, Column]:
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return F.to_json(F.array(name(lang), name(source))), F.to_json(F.array(name(lang)))


def learn(counted: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Estimates for every language and source, for every language as a whole, and for all texts.

    ``counted`` has the struct column ``quality`` of :func:`count_text`. Texts
    that fail the fixed limits take no part.
    """
    own, whole = _groups(counted, lang_col, source_col)
    stats = (counted.where(~base_failed(F.col("quality.n_words"), F.col("quality.n_repeat_words")))
             .select(F.explode(F.array(own, whole, F.lit(EVERY))).alias("grp"),
                     *[x.alias(f"x{i}") for i, x in enumerate(features("quality"))]))
    return fit_groups(checkpoint(stats))


def judge(counted: DataFrame, groups: DataFrame, limit: float = 5.0, lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """Add to the struct column ``quality`` the fields ``base_failed``, ``distance`` and ``kept``.

    The distance is the Mahalanobis distance from the text's language and
    source, from its language where the source has too few texts, or from all
    texts where the language has too few as well. A short
    text says less about its kind, so its distance is reduced by the root of
    n / (n + 50) for n words. Texts beyond ``limit`` are rejected.
    """
    own, whole = _groups(counted, lang_col, source_col)
    side = lambda name: small_side(groups).select(F.col("grp").alias(f"{name}_grp"), F.struct("center", "inverse").alias(name))
    every = groups.where(F.col("grp") == EVERY).select(F.col("grp").alias("every_grp"), F.struct("center", "inverse").alias("every"))
    n = F.col("row.quality.n_words")
    fit = F.coalesce("own", "whole", "every")
    failed = base_failed(n, F.col("row.quality.n_repeat_words"))
    return (counted.select(F.struct("*").alias("row"), own.alias("a"), whole.alias("b"), F.lit(EVERY).alias("c"))
            .join(side("own"), F.col("a") == F.col("own_grp"), "left")
            .join(side("whole"), F.col("b") == F.col("whole_grp"), "left")
            .join(F.broadcast(every), F.col("c") == F.col("every_grp"), "left")
            .select("row", fit["center"].alias("center"), fit["inverse"].alias("inverse"),
                    *[x.alias(f"x{i}") for i, x in enumerate(features("row.quality"))])
            .withColumn("distance", F.sqrt(_distance("center", "inverse") * n / (n + 50)))
            .select("row.*", F.col("row.quality").withField("base_failed", failed).withField("distance", F.col("distance"))
                    .withField("kept", ~failed & F.coalesce(F.col("distance") <= limit, F.lit(True))).alias("judged"))
            .withColumn("quality", F.col("judged")).drop("judged"))


def screen(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
           limit: float = 5.0) -> DataFrame:
    """Add the struct column ``quality`` to all documents: statistics, distance and verdict (``kept``).

    A null text is an empty one and fails; a null language or source is a group
    of its own. Texts are read twice, once to learn the groups and once to judge,
    so that no text has to be shuffled or stored. A column ``quality`` is replaced.
    """
    counted = docs.withColumn("quality", count_text(F.col(text_col)))
    groups = learn(counted.select("quality", lang_col, source_col), lang_col, source_col)
    return judge(counted, groups, limit, lang_col, source_col)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its statistics, whether it fails the fixed limits, and whether it is kept."""
    counted = checkpoint(read_corpus(spark, data_dir).select("doc_id", "lang", "source", count_text(F.col("text")).alias("quality")))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judge(counted, learn(counted)).select("doc_id", *[f"quality.{f}" for f in fields])
