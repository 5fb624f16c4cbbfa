"""Line deduplication against a plain-Python version of the rule."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.llm.lines import drop_shared_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def brute(rows, min_chars=10):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    last = 1 << 63
    owners = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(last if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < min_chars or len(owners[key(x)]) < 2
                or min(owners[key(x)]) == (last if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return out


def run(spark, rows, **options):
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, lines string")
    return [(r.doc_id, r.lines.n_lines, r.lines.n_dropped, r.lines.kept)
            for r in drop_shared_lines(df, **options).collect()]


order = lambda rows: sorted(rows, key=repr)
LINE = st.sampled_from(["", "short", "A shared sentence.", " a SHARED sentence.\t", "Été comme hiver", "été comme hiver",
                        "ÉTÉ comme hiver", "another long line", "another long line\r"])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6) | st.none(), st.lists(LINE, max_size=6).map("\n".join) | st.none()),
                max_size=8))
def test_equals_brute_force(spark, rows):
    assert order(run(spark, rows)) == order(brute(rows))


def test_long_text_and_hot_line(spark):
    rows = [(i, f"own line number {i}\nthe same line everywhere") for i in range(300)]
    rows.append((999, "\n".join(f"line {i} of a long text" for i in range(20_000)) + "\nthe same line everywhere"))
    assert order(run(spark, rows)) == order(brute(rows))


def test_higher_document_threshold(spark):
    rows = [(1, "line one is here\nline two is here"), (2, "line one is here\nline two is here"), (3, "line one is here")]
    got = {r[0]: r[3] for r in run(spark, rows, min_docs=3)}
    assert got == {1: rows[0][1], 2: "line two is here", 3: ""}


def test_far_apart_hashes_do_not_overflow(spark):
    # Both halves of a key's hash take any 64-bit value; their comparison must not depend on a difference.
    lines = [f"line number {i} of this text" for i in range(3000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(reversed(lines)))]
    assert order(run(spark, rows)) == order(brute(rows))
