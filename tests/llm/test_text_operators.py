"""Operators on texts against brute-force versions, on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from floodcast.llm import simhash
from floodcast.llm.language_id import identify_languages
from floodcast.llm.licences import scan_licences
from floodcast.llm.line_dedup import drop_frequent_lines
from floodcast.llm.mixing import mix_sources
from floodcast.llm.pieces import decoder, encode_texts, row_key
from floodcast.llm.simhash import near_duplicates

SCHEMA = "doc_id long, text string, source string, dropped string"
ODD = [None, "", " \t\n\x0b ", "\n\n", "É\né\nE\ne", "one", "word " * 5000, "▁a  b\x00\r\n漢字🙂"]


def make(spark, texts, sources=("a",)):
    """A table of the texts with an extra column whose name an operator might use itself."""
    rows = [(i, t, sources[i % len(sources)], "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_frequent_lines_go_everywhere_and_others_stay(spark):
    texts = [f"own {i}\n  SHARED line \nend {i % 7}\n" + "shared LINE\n" * (i % 3) for i in range(40)] + ODD + ["tail\n" * 200 + "Shared Line"]
    found = {r["doc_id"]: r for r in drop_frequent_lines(make(spark, texts), min_documents=6).collect()}
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    count = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if count[key(x)] < 6]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert found[i]["dropped"] == "mine"


def test_a_repeated_row_counts_as_one_document(spark):
    docs = make(spark, ["same line\nx"] * 3)
    repeated = docs.filter("doc_id = 0").unionByName(docs.filter("doc_id = 0"))
    assert {r["n_dropped"] for r in drop_frequent_lines(repeated, min_documents=2).collect()} == {0}
    assert {r["n_dropped"] for r in drop_frequent_lines(docs, min_documents=3).collect()} == {2}


def test_a_text_with_many_copies_keeps_one(spark):
    docs = make(spark, ["own 1\nshared", *["a text\nwith Copies\na text"] * 12, "own 2\n WITH copies"]).withColumn("n_chars", F.lit(0))
    left = corpus_pipeline.without_shared_lines(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {0: "own 1\nshared", 1: "a text\nwith Copies\na text", **dict.fromkeys(range(2, 13), ""), 13: "own 2"}
    assert "a text\nwith Copies\na text" in {r["text"] for r in corpus_pipeline.one_of_each_group(spark, left, "").collect()}


def brute_print(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text or ""))
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    base = " ".join(f"w{i * 7919 % 1009}" for i in range(400))
    copies = [base.replace(f"w{i}", "changed", 1) for i in range(1, 30)]
    texts = ODD + copies + [base.upper(), base] + [f"text {i} of its own with number {i * i}" for i in range(30)] + [""]
    found = {r["id"]: r for r in near_duplicates(make(spark, texts)).collect()}
    prints = [brute_print(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component"] for i in range(len(texts))] == group


def test_long_texts_have_the_fingerprint_of_one_piece(monkeypatch):
    text = " ".join(f"w{i * i}" for i in range(500)) + " "
    monkeypatch.setattr(simhash, "CHUNK_WORDS", 37)
    assert simhash.fingerprint(text, 4) == brute_print(text, 4)


def test_pivot_search_connects_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (12, 20, 3), dtype=np.uint64)
    prints = np.unique(centres[:, None] ^ np.bitwise_or.reduce(flips, axis=2))
    pairs = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 4, 1))
    forest = simhash.linked(prints, 4)

    def groups(edges):
        label = np.arange(len(prints))
        for a, b in edges:
            label[label == label[b]] = label[a]
        return {tuple(np.flatnonzero(label == x)) for x in label}

    assert groups(forest) == groups(pairs) and len(forest) < len(prints)


def test_mix_meets_targets_and_stops_at_three_epochs(spark):
    texts = ["w " * (1 + i % 9) for i in range(900)] + [None, ""]
    sources = ["a"] * 30 + ["b", "c", None] * 10
    docs = make(spark, texts, sources).withColumn("size", F.when(F.col("text") != "", F.length("text") / 2))
    mixed = mix_sources(docs, F.col("size"), F.lit(1.0)).toPandas()
    again = mix_sources(docs, F.col("size"), F.lit(1.0)).toPandas()
    assert mixed.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert len(mixed) == len(texts) and mixed["copies"].max() <= 3
    of = {s: g for s, g in mixed.fillna({"source": "none"}).groupby("source")}
    size = {s: g["size"].sum() for s, g in of.items()}
    limits, weights = {s: 3 * n for s, n in size.items()}, {"a": 5, "b": 2, "c": 1, "none": 5}
    target, free = {}, set(weights)
    while free:  # share out the rest by weight until no source is above its limit
        rest = sum(size.values()) - sum(target.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > limits[s]}
        target |= {s: limits[s] for s in over} if over else share
        free = free - over if over else set()
    for s, g in of.items():
        assert g["target"].iloc[0] == pytest.approx(target[s]) and g["source_size"].iloc[0] == size[s]
        assert abs((g["size"] * g["copies"]).sum() - target[s]) <= 5


def test_pieces_are_lossless_reproducible_and_varied(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, "a" * 3000, "The same sentence.", "The same sentence."]
    first, second = (encode_texts(make(spark, texts), model, row_key("doc_id", seed=s)).cache() for s in (0, 1))
    rows = {r["doc_id"]: r for r in first.withColumn("back", decoder(model)("piece_ids")).collect()}
    assert [rows[i]["back"] for i in range(len(texts))] == texts
    assert all(rows[i]["lossless"] or texts[i] is None for i in rows)
    again = {r["doc_id"]: r["piece_ids"] for r in encode_texts(make(spark, texts).repartition(3), model, row_key("doc_id")).collect()}
    assert again == {i: r["piece_ids"] for i, r in rows.items()}
    assert {r["doc_id"]: r["piece_ids"] for r in second.collect()} != again
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert library.decode(rows[len(texts) - 1]["piece_ids"]) == texts[-1]


def test_runs_of_blanks_become_longer_pieces(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [f"if x:\n{' ' * n}y = 1{' ' * n}\n" for n in (1, 2, 9, 64, 65, 66, 130, 200)]
    rows = encode_texts(make(spark, texts * 20), model, row_key("doc_id")).withColumn("back", decoder(model)("piece_ids")).orderBy("doc_id").collect()
    assert [r["back"] for r in rows] == texts * 20 and all(r["lossless"] for r in rows)
    assert any(library.id_to_piece(i) == "▁" * 8 for r in rows for i in r["piece_ids"])
    run = library.piece_to_id("▁" * 8)
    assert spark.createDataFrame([([run],)], "ids array<int>").select(decoder(model)("ids")).first()[0] == " " * 7


def test_segmentations_are_drawn_by_their_probability(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    from floodcast.llm.pieces import read_pieces

    weight = {data: np.exp(score) for data, score in read_pieces(model) if score is not None}
    word, ways = b" then", {}
    for cuts in itertools.product((0, 1), repeat=len(word) - 1):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [word[a:b] for a, b in zip(at, at[1:])]
        if all(p in weight for p in parts):
            ways[len(parts)] = ways.get(len(parts), 0) + np.prod([weight[p] for p in parts])
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("then").alias("text"))
    drawn = encode_texts(docs, model, row_key("doc_id"), smoothing=1.0).groupBy(F.size("piece_ids").alias("n")).count().collect()
    for r in drawn:
        assert r["count"] / 20000 == pytest.approx(ways[r["n"]] / sum(ways.values()), abs=0.015)


def test_language_is_learned_from_labelled_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, docs.filter(~held_out)).filter(held_out)
    right, count, low, high = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert count > 150 and right > 0.95 and 0 <= low <= high <= 1
    odd = identify_languages(make(spark, [None, "", "12 !?", "the word and the other"]), docs).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd][:3] == ["und"] * 3 and odd[3]["lang_pred"] != "und"
    assert {r["lang_pred"] for r in identify_languages(make(spark, ["text"]), docs.limit(0)).collect()} == {"und"}


def test_documents_without_any_labels_stay(spark):
    docs = make(spark, ["some text", None, "12 !?", "", "other text"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.in_a_language(spark, docs, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in kept} == {(0, "und"), (4, "und")}


def test_licences_are_inherited_from_the_nearest_folder(spark):
    filler = "Some words about nothing in particular, and more of them."
    files = {
        "a/LICENSE": "Released under the MIT License.",
        "a/b/COPYING": f"{filler}\nLicensed under the Apache License, Version 2.0.",
        "a/x.py": filler, "a/b/c/d/y.py": None, "a/b/z.py": "# Licensed under CC BY-NC 4.0.\n" + filler, "q/r.py": "", "top.py": filler,
    }
    table = spark.createDataFrame(list(files.items()), "path string, text string")
    found = {r["path"]: (r["own_licence"], r["licence"], r["inherited_from"]) for r in scan_licences(table).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "MIT", None),
        "a/b/COPYING": ("Apache-2.0", "Apache-2.0", None),
        "a/x.py": (None, "MIT", "a"),
        "a/b/c/d/y.py": (None, "Apache-2.0", "a/b"),
        "a/b/z.py": ("CC-BY-NC-4.0", "CC-BY-NC-4.0", None),
        "q/r.py": (None, None, None),
        "top.py": (None, None, None),
    }


def test_standard_notices_are_found_in_wrapped_headers(spark):
    free = "# Copyright (C) 2020 Some Body\n#\n# This {0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1} as published by\n# the Free Software Foundation, either version {2} of the License, or\n# (at your option) any later version.\n#\n# This {0} is distributed in the hope that it will be useful,\nimport os\n"
    bsd = """Copyright (c) 2020, Some Body

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    names = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    title = "                    GNU {}\n                       Version {}\n\n Copyright (C) Free Software Foundation, Inc.\n"
    files = [
        ("GPL-3.0", free.format("program", "General Public License", 3)),
        ("GPL-2.0", free.format("program", "General Public License", 2)),
        ("LGPL-2.1", free.format("library", "Lesser General Public License", 2.1)),
        ("AGPL-3.0", free.format("program", "Affero General Public License", 3)),
        ("GPL-2.0", title.format("GENERAL PUBLIC LICENSE", "2, June 1991")),
        ("GPL-3.0", title.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007")),
        ("LGPL-3.0", title.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007")),
        ("BSD-2-Clause", bsd.format("")),
        ("BSD-3-Clause", bsd.format(names)),
        *[(None, f"The program of the evening is free, and the library\nis open to the general public in version {i}.\n" * 3) for i in range(40)],
    ]
    table = spark.createDataFrame([(f"{i}/x", t, e) for i, (e, t) in enumerate(files)], "path string, text string, expected string")
    found = scan_licences(table).orderBy(F.col("path")).collect()
    assert [(r["path"], r["own_licence"]) for r in found] == [(r["path"], r["expected"]) for r in found]


@pytest.mark.parametrize("operator", [drop_frequent_lines, near_duplicates, lambda d: mix_sources(d, F.length("text"), F.lit(None)), lambda d: identify_languages(d, d.withColumn("lang", F.lit("x")))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(make(spark, ["x"]).limit(0)).count() == 0
