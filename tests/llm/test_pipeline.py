"""The corpus pipeline on a small corpus with clashing column names."""

import corpus_pipeline


def test_other_columns_pass_through(spark):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/small-corpus"
    words = lambda i: " ".join(f"word{(i * 31 + k * k) % 977}" for k in range(60))
    rows = [(i, f"{words(i)}\nThe same closing line everywhere", "en", "web", 400, f"q{i}", [i], float(i), "t", -i, "r") for i in range(40)]
    rows += [(100, "too short", "en", "web", 9, "q", [1], 1.0, "t", 0, "r"), (101, rows[3][1], *rows[3][2:]),
             (102, None, None, None, None, None, None, None, None, None, None)]
    names = ("doc_id long, text string, lang string, source string, n_chars long, quality string, found array<long>, "
             "lines double, token_ids string, n_tokens long, row string")
    spark.createDataFrame(rows, names).write.parquet(f"{path}/documents.parquet")
    leaked = "a benchmark passage that nobody should have in a corpus for training at all"
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    # A whole copy loses all its lines to the first text; one text without lines stays.
    assert sorted(found) == [*range(40), 101] and found.pop(101).text == ""
    for i, row in found.items():
        assert (row.quality, row.found, row.lines, row.token_ids, row.n_tokens, row.row) == (f"q{i}", [i], float(i), "t", -i, "r")
        assert row.text == (rows[0][1] if i == 0 else words(i)) and row.n_chars == len(row.text)
        assert len(row.token_ids_) == 4 * row.n_tokens_ > 0
