"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents with one fingerprint are one class. Two fingerprints that differ in few
bits agree in some blocks of bits; classes meet in the buckets of those blocks. In a
bucket every fingerprint has a row of Hamming distances to fixed reference
fingerprints (the pivots). By the triangle inequality a pair whose rows differ by
more than the limit in any coordinate can't be linked and is discarded; the
distance of the survivors is then computed.

A bucket returns a spanning forest of its links, not all pairs, and crowded buckets
are cut into chunks that meet pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed
from floodcast.llm.components import connected_components

SEED = 42
CHUNK_WORDS = 1 << 18
CROWDED = 4096
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text: bit i is set if more than half of the shingle hashes have it.

    Words are runs without white space, A to Z lower-cased. A text of fewer words than
    a shingle is one shingle; a text without words has fingerprint 0. Long texts are
    read in chunks of words, so memory doesn't grow with their number of shingles.
    """
    rest = (text or "").encode("utf-8").lower()
    ones, total, words = np.zeros(64, dtype=np.int64), 0, []
    while more := rest.split(None, CHUNK_WORDS):
        rest = more.pop() if len(more) > CHUNK_WORDS else b""
        words = words[max(0, len(words) - shingle_words + 1) :] + more
        joined = b" ".join(words)
        starts = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum([len(w) + 1 for w in words], out=starts[1:])
        n = max(1, len(words) - shingle_words + 1)
        ends = starts[len(words) - n + 1 :] - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())], dtype="<u8")
        for part in np.array_split(hashes.view(np.uint8).reshape(-1, 8), 1 + n // 65536):
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += n
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0]) if total else 0


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, fingerprint) of every document; the 64 bits are held in a signed long."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": found.view(np.int64)})

    slim = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return slim.mapInPandas(of_batches, "id bigint, fingerprint bigint")


def linked(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of pairs within ``max_bits``, as a spanning forest of all such links.

    A search from each fingerprint over those not yet reached; the pivot table
    discards most of them before their distance is computed.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, found = np.arange(len(prints)), []
    while len(left) > 1:
        front, left = [int(left[0])], left[1:]
        while front and len(left):
            at = front.pop()
            survive = left
            for pivot in range(len(PIVOTS)):
                survive = survive[np.abs(table[survive, pivot] - table[at, pivot]) <= max_bits]
                if not len(survive):
                    break
            near = survive[np.bitwise_count(prints[survive] ^ prints[at]) <= max_bits]
            if len(near):
                found += [(at, x) for x in near.tolist()]
                front += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)
    return found


def bucket_keys(max_bits: int):
    """Keys of the buckets of a fingerprint.

    The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints that differ in at
    most ``max_bits`` bits agree in at least two blocks, so they share a bucket.
    """
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(
        *(
            F.struct(F.lit(n).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b))).alias("bits"))
            for n, (a, b) in enumerate(combinations(blocks, 2))
        )
    )


def links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) between classes (fingerprint, node) that connect all classes within ``max_bits``."""
    keyed = classes.select("fingerprint", "node", F.explode(bucket_keys(max_bits)).alias("bucket"))
    crowded = (
        keyed.groupBy("bucket").count().filter(F.col("count") > CROWDED)
        .select("bucket", F.ceil(F.col("count") / CROWDED).cast("int").alias("chunks"))
    )
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("node"), chunks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), chunks - 1), lambda x: F.struct(F.least(x, own).alias("a"), F.greatest(x, own).alias("b")))
    members = (
        keyed.join(crowded, "bucket", "left")
        .select("bucket", F.explode(cells).alias("cell"), "fingerprint", "node")
        .groupBy("bucket", "cell")
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes") > 1)
        .select("prints", "nodes")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (nodes[a], nodes[b])
                for prints, nodes in zip(batch["prints"], batch["nodes"])
                for a, b in linked(np.asarray(prints, dtype=np.int64).view(np.uint64), max_bits)
            ]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return members.mapInPandas(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component) of every row of ``docs``.

    ``component`` is the smallest id that can be reached over fingerprints at most
    ``max_bits`` apart, the row's own included. Null and empty texts have fingerprint 0
    and are linked like any other. Repeated rows come back as often as they stand there.
    A row with a null id gets the component of the other rows with its fingerprint, or
    null if there are none.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("node")).filter("node is not null"))
    found = connected_components(links(classes, max_bits))
    labelled = classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(labelled, "fingerprint", "left").select("id", "fingerprint", "component")
