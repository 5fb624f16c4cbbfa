"""Small cases for quality rules, benchmark passages, licences, URLs and secrets. All contents are made up for the test."""

import random

from pyspark.sql import functions as F

from sensorflow.llm.decontaminate import PassageIndex, find_passages
from sensorflow.llm.licenses import scan_licenses
from sensorflow.llm.quality import screen, text_counts
from sensorflow.llm.secrets import findings
from sensorflow.llm.urls import judge_urls, spread_trust

PASSAGE = "The quick brown fox jumps over the lazy dog while seven wizards quietly boxed the five dozen jugs of liquor."


def test_text_counts():
    assert text_counts(None) == text_counts("") == (0, 0, 0, 0, 0, 0)
    assert text_counts("a b c d e\na b c d e\n\n# É")[:5] == (12, 12, 1, 1, 10)


def test_outliers_of_a_source_are_rejected(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(80))
    rows = [(i, prose(), "en", "s") for i in range(300)]
    rows += [(900, " ".join("#" + w + "$" for w in prose().split()), "en", "s"), (901, None, None, None), (902, prose(), None, "t")]
    kept = {r.doc_id for r in screen(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
            .where("quality.kept").collect()}
    assert not kept & {900, 901} and 902 in kept and len(kept) > 295


def test_texts_of_rare_languages_are_judged(spark):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(80))
    rows = [(i, prose(), f"l{i % 5}", "s") for i in range(100)]
    rows.append((900, " ".join("#" + w + "$" for w in prose().split()), "l1", "s"))
    got = screen(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).select("doc_id", "quality.*").collect()
    assert [r.doc_id for r in got if not r.kept] == [900] and all(r.distance is not None for r in got)


def test_passages_with_few_edits(spark):
    index = PassageIndex([7], [PASSAGE], 0.05, 40)
    edited = PASSAGE.upper().replace("LAZY", "LAZZY").replace("FIVE", "FIXE")
    found = index.find("é " * 50 + edited + " and more")
    assert [(f["item_id"], f["edits"]) for f in found] == [(7, 2)]
    assert ("é " * 50 + edited)[found[0]["start"]:found[0]["stop"]].startswith("THE QUICK")
    assert index.find(PASSAGE[:50]) == index.find(None) == index.find("a" * 5000) == []
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "")], "item_id int, text string")
    docs = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "clean")], "doc_id int, text string")
    for block in (50, 4_000_000):
        got = docs.select("doc_id", F.size(find_passages(F.col("text"), benchmark, block_chars=block)).alias("n")).collect()
        assert {r.doc_id: r.n for r in got} == {1: 1, 2: 0, 3: 0}


def test_short_passages_with_their_share_of_edits():
    for length in (40, 46, 60, 80, 100, 109):
        passage = PASSAGE[:length].strip(" .")
        edits = int(0.05 * len(passage))
        edited = list(passage)
        for k in range(edits):
            edited[(2 * k + 1) * len(passage) // (2 * edits)] = "0"
        found = PassageIndex([7], [passage], 0.05, 30).find("before it " + "".join(edited) + " after it")
        assert [f["edits"] for f in found] == [edits]


def test_licenses(spark):
    texts = ["word " * 400 + "RELEASED under the\nMIT license! " + "word " * 9, "Licensed under CC BY-NC 4.0.", "no license here at all", None, ""]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_short_notices_and_similar_licenses(spark):
    gnu = ("it under the terms of the GNU {} as published by the Free Software Foundation, "
           "either version {} of the License, or (at your option) any later version.")
    texts = {"All rights reserved": "(c) A. Writer. ALL rights\nreserved.", "CC0-1.0": "Released under CC0 1.0.",
             "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.", "GPL-2.0": gnu.format("General Public License", "2"),
             "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
             "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public License", "3"),
             "AGPL-3.0": gnu.format("Affero General Public License", "3"), "none": "Overall rights reserved seats"}
    got = scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((name, name) for name in texts if name != "none")


def test_urls(spark):
    urls = ["HTTPS://A.Example.NET/en/x?q", "http://a.example.net/de/", "http://b.org/fr/", "http://anet/x", "http://x.net", None, "no url"]
    got = {r.url: r.judged for r in judge_urls(spark.createDataFrame([(u, None) for u in urls], "url string, html string")).collect()}
    assert [(got[u].host, got[u].path, got[u].rule) for u in urls] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("a.example.net", "/de/", "net/"), ("b.org", "/fr/", "org/fr/"),
        ("anet", "/x", None), ("x.net", "", None), ("", "", None), ("", "", None)]


def test_trust_and_distrust_reach_other_hosts_of_a_site(spark):
    rules = [("allow", "a.good.org", "/"), ("block", "a.bad.org", "/")]
    urls = ["http://a.good.org/", "http://b.good.org/", "http://a.bad.org/", "http://x.b.bad.org/", "http://c.other.org/", "http://10.0.0.1/"]
    got = {r.judged.host: r.judged for r in judge_urls(spark.createDataFrame([(u, None) for u in urls], "url string, html string"), rules).collect()}
    assert got["b.good.org"].trust > 0 == got["b.good.org"].distrust and got["b.good.org"].verdict == "allow"
    assert got["x.b.bad.org"].distrust > 0 == got["x.b.bad.org"].trust and got["x.b.bad.org"].verdict == "block"
    assert all(got[h].trust == got[h].distrust == 0 for h in ("c.other.org", "10.0.0.1"))


def test_short_and_punctuated_values_are_candidates():
    # Credentials made up for the test.
    texts = {'password = "S3cure!pass9"': "S3cure!pass9", 'DB_PASSWORD="Winter2024"': "Winter2024", "api_key: x9$": "x9$",
             "{'token': 'a b'}": "a b", "API_KEY=0a1b2c3d4e5f60718293": "0a1b2c3d4e5f60718293"}
    assert {t: [t[f["start"]:f["stop"]] for f in findings(t)] for t in texts} == {t: [v] for t, v in texts.items()}
    assert findings("the key to it") == []


def test_whole_web_tokens_and_values_that_end_at_the_next_one():
    # Made-up credentials.
    token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0.dozjgNryP4J3jVmNHl0w5N"
    strings = lambda text: [text[f["start"]:f["stop"]] for f in findings(text)]
    assert strings(f"see {token} here") == strings(f"token: {token}") == [token]
    assert strings("DB_PASSWORD=Winter2024&api_key=abc=d") == ["Winter2024", "abc=d"]
    assert strings("auth=user:pa55secret=x1") == ["user:pa55", "x1"]
    # Values do not contain each other, so their total length is that of the text at most.
    text = "token_key=a1" * 5000
    assert sum(map(len, strings(text))) <= len(text)


def test_secret_features():
    text = 'some words token = "0a1b2c3d4e5f60718293" and alongwordwithoutdigits'
    first, second = findings(text)
    assert text[first["start"]:first["stop"]] == "0a1b2c3d4e5f60718293"
    assert first["hint"] == first["assigned"] == 1 and second["assigned"] == 0
    assert findings(None) == findings("short") == []


def test_sites_under_a_public_ending_stay_apart(spark):
    hosts = ["bad.co.uk", "innocent.co.uk", "shop.other.co.uk", "www.bad.co.uk", "mine.github.io", "evil.github.io", "a.site.example", "b.site.example"]
    pages = spark.createDataFrame([(h, f"http://{h}/", "") for h in hosts], "host string, url string, html string")
    rules = [("block", "bad.co.uk", "/"), ("block", "evil.github.io", "/"), ("block", "a.site.example", "/")]
    got = {r.host: r.judged.verdict for r in judge_urls(pages, rules).collect()}
    assert {h for h, v in got.items() if v == "block"} == {"bad.co.uk", "www.bad.co.uk", "evil.github.io", "a.site.example", "b.site.example"}


def test_trust_reaches_hosts_far_from_a_seed(spark):
    names = [f"h{i}.example" for i in range(20)]
    edges = spark.createDataFrame([(a, b, 1) for a, b in zip(names, names[1:])], "src string, dst string, n long")
    seeds = spark.createDataFrame([(names[0], 1, 0)], "host string, trust long, distrust long")
    got = {r.host: r.trust for r in spread_trust(edges, seeds).collect()}
    assert all(abs(got[name] - 0.15 * 0.85 ** i) < 0.01 and got[name] > 0 for i, name in enumerate(names))
