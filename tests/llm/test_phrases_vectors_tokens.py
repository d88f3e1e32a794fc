"""Phrases, vector groups and token alignment against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floodcast.llm import alignment, phrases, queries, vector_groups
from floodcast.llm.alignment import align_tokens
from floodcast.llm.phrases import collocations
from floodcast.llm.vector_groups import near_duplicate_vectors

DOCS = "doc_id long, text string, lang string, words string, links string"


def documents(spark, texts, langs=("en",)):
    """A table of the texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "mine", "mine") for i, t in enumerate(texts)], DOCS)


def brute_collocations(rows, most, least, depth):
    found = []
    for lang in {lang or "und" for _, lang in rows}:
        count = Counter()
        for text in (t for t, own in rows if (own or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                words = re.findall(r"[^\x20\x09]+", piece)
                count.update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, min(depth, len(words) - i) + 1))
        n = sum(c for p, c in count.items() if len(p) == 1)
        kept = {p: c for p, c in count.items() if c >= least and len(p) > 1}
        inner = {p[i : i + k] for p in kept for k in range(2, len(p)) for i in range(len(p) - k + 1) if count[p[i : i + k]] == kept[p]}
        rated = []
        for p, a in kept.items():
            score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                rated.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, r[2].decode(), -r[1], r[3], r[4], n, -r[0]) for i, r in enumerate(sorted(rated)[:most])]
    return sorted(found)


@pytest.mark.parametrize("group", [1 << 21, 40])
def test_phrases_equal_all_counted_word_runs(spark, monkeypatch, group):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    rng = random.Random(4)
    words = ["the", "The", "of", "a", "rain", "\x01", "É", "é", "gauge"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) + rng.choice([".", ", ", "\n", "\t\t", ""]) + "in the long run" for _ in range(150)]
    texts += [None, "", " \t ", "...", "the of " * 3000, *["a copied line of text"] * 20]
    langs = ("en", "de", None)
    got = collocations(documents(spark, texts, langs), most=40, least=6, depth=4).collect()
    assert sorted(map(tuple, got)) == brute_collocations([(t, langs[i % 3]) for i, t in enumerate(texts)], 40, 6, 4)


def test_no_phrases_without_texts(spark):
    assert collocations(documents(spark, []), 5).count() == 0
    assert collocations(documents(spark, [None, "one"]), 5, least=1).count() == 0


def brute_groups(rows, least):
    """Links and smallest reachable id by a plain search over all pairs."""
    valid = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: [j for j, w in valid.items() if j != i and v @ w >= least] for i, v in valid.items()}
    found = {}
    for start in sorted({i for i, _ in rows}):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in found:
                found[i] = (len(near.get(i, ())), start)
                todo += near.get(i, ())
    return found


@pytest.mark.parametrize("cell, block", [(4096, 4096), (60, 25)])
def test_vector_groups_equal_a_search_over_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_groups, "CELL_ROWS", cell)
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", block)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 12))
    rows = [(i, (base[i % 60] + rng.normal(size=12) * 0.12).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 400)] + [(400, (np.array(rows[9][1]) * 1e200).tolist())]
    odd = [(500, None), (501, [0.0] * 12), (502, [1.0, None] * 6), (503, [float("nan")] * 12), (504, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, v, "mine") for i, v in rows + rows[:5] + odd] + [(None, rows[0][1], "mine")], "vec_id long, vector array<double>, node string")
    found = near_duplicate_vectors(table, 0.9).collect()
    expected = brute_groups([(i, v if i != 400 else rows[9][1]) for i, v in rows + odd], 0.9)
    assert len(found) == len(expected) == 406
    assert {r["id"]: (r["n_links"], r["component"]) for r in found} == expected


def test_packed_rows_of_small_numbers_take_little_room():
    rng = np.random.default_rng(2)
    small = np.sort(rng.integers(-1, 20_000, (5000, 5)), axis=0)
    for rows in (small, small * 7, small[:0]):
        assert np.array_equal(phrases.unpacked(phrases.packed(rows), 5), rows)
    mixed = rng.integers(-1, 20_000, (5000, 5))
    assert len(phrases.packed(mixed)) < 2.1 * mixed.size


def test_vectors_are_not_copied_to_many_small_cells(spark, monkeypatch):
    cells, k_means = [], vector_groups.spherical_k_means
    monkeypatch.setattr(vector_groups, "spherical_k_means", lambda rows, k: cells.append(k) or k_means(rows, k))
    rows = np.random.default_rng(5).normal(size=(9000, 8)).tolist()
    found = near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, vector array<float>"), 0.999)
    assert found.count() == 9000 and cells == [1]


def test_no_groups_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert near_duplicate_vectors(empty).count() == 0
    zero = near_duplicate_vectors(spark.createDataFrame([(3, [0.0])], empty.schema))
    assert [tuple(r) for r in zero.collect()] == [(3, 0, 3)]


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_alignment(vocabularies, text):
    """Groups from the decoded bytes of both tokenizers' output for the whole text."""
    a, b = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in letters} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in letters)}
    first = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    plain = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    second = [(i, plain(b.id_to_piece(i))) for i in b.encode(text)]
    if not text or not (" " + text).encode() == b"".join(x for _, x in first) == b"".join(x for _, x in second):
        return 0, 0, ""
    ends = [dict(zip(np.cumsum([len(x) for _, x in side]).tolist(), range(1, len(side) + 1))) for side in (first, second)]
    groups, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append(",".join(str(x) for x, _ in first[i : ends[0][end]]) + "|" + ",".join(str(x) for x, _ in second[j : ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return len(first), len(second), ";".join(groups)


def odd_texts():
    rng = random.Random(3)
    signs = ["a", "b", " ", "  ", "\n", "\t", "\x00", "é", "漢", "🙂", ".", "'s", "<|endoftext|>", "</s>", "\xa0", "　", "\x1c", "́", " rain", " gauge"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(300)]
    return [None, "", " ", "▁a b", "long " * 5000, "x" * 3000, "Même 漢字 🙂", *texts, *texts[:5]]


def test_few_characters_are_aligned_at_once(vocabularies):
    with open(vocabularies[0], encoding="utf-8") as a, open(vocabularies[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    sizes, align = [], aligner.align
    aligner.align = lambda parts: sizes.append(sum(map(len, parts))) or align(parts)
    found = aligner.aligned([" ".join(f"w{i}x{j}" for j in range(2000)) for i in range(40)])
    assert len(found) == 40 and max(sizes) < 100_000


def test_alignment_equals_the_decoded_bytes(spark, vocabularies):
    texts = odd_texts()
    found = {r["doc_id"]: r for r in align_tokens(documents(spark, texts), *vocabularies).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert (found[i]["n_a"], found[i]["n_b"], found[i]["groups"]) == brute_alignment(vocabularies, text or ""), repr(text)
        assert len(found[i]["links"]) == (found[i]["groups"].count(";") + 1 if found[i]["groups"] else 0)
    assert align_tokens(documents(spark, []), *vocabularies).count() == 0


def test_results_over_tables_of_a_folder(spark, scratch, vocabularies):
    texts = odd_texts()[:60]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.aligned_tokens(spark, scratch).collect()}
    aligned = {i: brute_alignment(vocabularies, t or "") for i, t in enumerate(texts)}
    pairs = {i: [tuple(int(side.split(",")[-1]) for side in g.split("|")) for g in a[2].split(";") if g] for i, a in aligned.items()}
    count = Counter(p for found in pairs.values() for p in found)
    best = {b: max(c for (_, other), c in count.items() if other == b) for _, b in count}
    for i, (n_a, n_b, groups) in aligned.items():
        own = pairs[i]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(rows[i]) == (i, n_a, n_b, len(own), len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own), digest)
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.95, 0.1]), (5, [0.0, 1.0]), (6, None)], "vec_id long, embedding array<double>")
    vectors.write.parquet(f"{scratch}/embeddings.parquet")
    kept = queries.near_duplicate_embeddings(spark, scratch).orderBy("vec_id").collect()
    assert [tuple(r) for r in kept] == [(1, 1, 1, True), (2, 1, 1, False), (5, 0, 5, True), (6, 0, 6, True)]
    best = queries.highest_products(spark, scratch).where(F.col("rank") == 1)
    assert best.count() == 0  # no id is divisible by 20
