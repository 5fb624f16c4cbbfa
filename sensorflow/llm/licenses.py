"""License scans: notices of known licenses inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import read_corpus

# Notices by which the common licenses are declared in a text.
TEMPLATES = {
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3",
                "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"],
    "All rights reserved": ["All rights reserved"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "Released under CC0 1.0", "CC0 1.0 Universal",
                "has waived all copyright and related or neighboring rights to"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 2 of the License, or (at your option) any later version"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1",
                "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                "either version 2.1 of the License, or (at your option) any later version"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3",
                "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
SHINGLE = 5
HASHES = 32  # bands of one hash each: a similarity of 1/4 collides with probability 0.9999
NOT_WORD = r"[^\p{L}\p{N}]+"


def fold_words(text: Column) -> Column:
    """The words in lower case, parted by one space."""
    return F.btrim(F.regexp_replace(F.lower(text), NOT_WORD, " "))


def add_shingles(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Replace the text by hashes of all five words in a row, in lower case; none for shorter texts."""
    word = lambda i, k: F.get("_words", i + k)
    return (df.withColumn("_words", F.split(fold_words(F.col(text_col)), " "))
            .withColumn("_last", F.size("_words") - SHINGLE).drop(text_col)
            .withColumn(out, F.when(F.col("_last") >= 0, F.transform(
                F.sequence(F.lit(0), F.greatest("_last", F.lit(0))),
                lambda i: F.xxhash64(*[word(i, k) for k in range(SHINGLE)]))).otherwise(F.array().cast("array<long>")))
            .drop("_words", "_last"))


def minhash(hashes: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(HASHES)),
                       lambda k: F.struct(k.alias("k"), F.array_min(F.transform(hashes, lambda h: F.xxhash64(k, h))).alias("v")))


def short_notices(docs: DataFrame, notices: list[tuple[str, str]], id_col: str) -> DataFrame:
    """Notices (license, text) of fewer words than a shingle has: all their words in a row, or nothing."""
    words = docs.sparkSession.createDataFrame(notices, "license string, text string").select("license", fold_words(F.col("text")).alias("words"))
    short = [r for r in words.collect() if r.words and len(r.words.split(" ")) < SHINGLE]
    found = F.array(*[F.when(F.col("words").contains(f" {r.words} "), r.license) for r in short]).cast("array<string>")
    return (docs.select(id_col, F.concat(F.lit(" "), fold_words(F.col("text")), F.lit(" ")).alias("words"))
            .select(id_col, F.explode_outer(found).alias("license")).where("license is not null")
            .select(id_col, "license", F.lit(1.0).alias("containment")))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """The licenses declared in each document: rows (id, license, containment), one per license found.

    Case, punctuation and line breaks make no difference. A notice is found if at
    least ``containment`` of its five-word shingles lie in one window of the
    text. For notices of up to c shingles (c a power of two) the windows are 2c
    long and start every c, so that a notice lies in one as a whole and makes up
    a quarter of it at least. MinHash bands then retrieve the notices to compare
    a window with. Windows that share no shingle with any notice cannot match
    and are dropped before they are hashed. Notices of under five words are found
    as a whole. Null and empty texts declare nothing.

    Some notices differ in a word or two, such as a version. Of the shingles that
    tell a notice from a similar one of another license, half must be there too.
    """
    spark = docs.sparkSession
    notices = [(name, text) for name, texts in templates.items() for text in texts]
    known = (add_shingles(spark.createDataFrame(notices, "license string, text string"), "text", "hashes")
             .select("license", F.array_distinct("hashes").alias("notice")).where(F.size("notice") > 0))
    rows = known.collect()  # the given templates, not data
    wanted = sorted({h for r in rows for h in r.notice})
    classes = sorted({1 << (len(r.notice) - 1).bit_length() for r in rows})
    telling = lambda r: [sorted(set(r.notice) - set(o.notice)) for o in rows
                         if o.license != r.license and set(r.notice) & set(o.notice) and set(r.notice) - set(o.notice)]
    signed = spark.createDataFrame(
        [(r.license, r.notice, telling(r), 1 << (len(r.notice) - 1).bit_length()) for r in rows],
        "license string, notice array<long>, telling array<array<long>>, size int").select(
            "license", "notice", "telling", "size", F.inline(minhash(F.col("notice"))))

    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    hit = (add_shingles(texts, "text", "hashes")
           .withColumn("at", F.filter(F.transform("hashes", lambda h, i: F.when(h.isin(wanted), i)), F.isnotnull)))
    # An outer explode, as Spark would test an inner one's array before it and compute the words again for each shingle.
    place = lambda i, size, back: F.struct(
        F.lit(size).alias("size"), F.greatest((F.floor(i / size) - back).cast("int"), F.lit(0)).alias("start"))
    places = F.array_distinct(F.flatten(F.transform(
        "at", lambda i: F.array(*[place(i, size, back) for size in classes for back in (0, 1)]))))
    windows = (hit.select(id_col, "hashes", F.explode_outer(places).alias("p")).where("p is not null")
               .select(id_col, "p.size", F.slice("hashes", F.col("p.start") * F.col("p.size") + 1, 2 * F.col("p.size")).alias("window")))
    share = F.size(F.array_intersect("notice", "window")) / F.size("notice")
    return (windows.select(id_col, "size", "window", F.inline(minhash(F.col("window"))))
            .join(F.broadcast(signed), ["size", "k", "v"])
            .where(F.forall("telling", lambda t: 2 * F.size(F.array_intersect(t, "window")) >= F.size(t)))
            .select(id_col, "license", share.alias("containment")).where(F.col("containment") >= containment)
            .union(short_notices(texts, notices, id_col))
            .groupBy(id_col, "license").agg(F.max("containment").alias("containment")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each license that a document declares, with the share of the notice found."""
    return scan_licenses(read_corpus(spark, data_dir))
