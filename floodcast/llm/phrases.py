"""Phrase collocations from truncated suffix trees that tasks build independently.

Every word of a text starts a suffix; only its first few words matter for phrases. The
suffixes are partitioned vertically, by how they begin: a beginning that more suffixes
share than a task should hold is extended by a word until none does, and beginnings are dealt to
groups of bounded size. A task sorts the suffixes of a group, which makes them the leaves of
its subtree, and reads the count of each phrase from the total of the leaves below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed

#: Bytes that end a piece of text, and the token that stands for them; no word holds it.
ENDS, END = b".,;:!?\n\x0b\x0c\r", b"."
PLAIN = bytes.maketrans(ENDS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", END * len(ENDS) + b" abcdefghijklmnopqrstuvwxyz")
BATCH_WORDS = 1 << 20
#: Suffixes that a group should have. On very large corpora groups grow, so that at most
#: MOST_SHARED beginnings of each length need to be extended.
GROUP_SUFFIXES, MOST_SHARED = 1 << 21, 1 << 18
#: Bits of the filter that tells tasks which words are too rare for any phrase. Its size is fixed; words
#: that fall on the same bit only cost some work.
FILTER_BITS = 1 << 26


def suffix_starts(texts: Iterator[str | None], depth: int) -> Iterator[tuple[list[bytes], int]]:
    """Words and piece ends of all texts in order, in lists of bounded length, and how many suffixes start in each.

    A list repeats the last ``depth - 1`` words of the one before it, whose suffixes end there.
    """
    words: list[bytes] = []
    for text in texts:
        rest = (text or "").encode("utf-8").translate(PLAIN).replace(END, b" . ")
        while rest:
            more = rest.split(None, BATCH_WORDS)
            rest = more.pop() if len(more) > BATCH_WORDS else b""
            words += more
            if len(words) > BATCH_WORDS + depth:
                yield words, len(words) - depth + 1
                words = words[len(words) - depth + 1 :]
        words.append(END)
    yield words + [END] * (depth - 1), len(words)


def bit_of(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b" " + word) % FILTER_BITS


def windows(words: list[bytes], starts: int, depth: int, lang: str, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, and a row of ``depth`` word numbers for each suffix, -1 from a piece end or rare word on.

    Suffixes of fewer than two words are left out.
    """
    ids, distinct = pd.factorize(np.array(words, dtype=object))
    bits = np.array([bit_of(lang, w) for w in distinct])
    usable = (frequent[bits >> 3] >> (bits & 7) & 1).astype(bool) & (distinct != END)
    ids = np.where(usable[ids], ids, -1).astype(np.int32)
    first = np.flatnonzero((ids[:starts] >= 0) & (np.append(ids[1:], -1)[:starts] >= 0))
    rows = np.stack([ids[first + n] for n in range(depth)], axis=1)
    return distinct, np.where(np.logical_and.accumulate(rows >= 0, axis=1), rows, -1)


def leaves(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows sorted word by word, equal ones merged, and their total counts."""
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))) if len(rows) else order
    return rows[new], np.add.reduceat(counts[order], new) if len(rows) else counts


def subtree(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and counts of all nodes below the first word with a count of at least ``least``, level by level."""
    rows, counts = leaves(rows, counts)
    changed = np.zeros(len(rows), bool)
    changed[:1] = True
    for depth in range(1, rows.shape[1] + 1):
        changed[1:] |= rows[1:, depth - 1] != rows[:-1, depth - 1]
        first = np.flatnonzero(changed)
        if depth > 1 and len(first):
            total = np.add.reduceat(counts, first)
            kept = (total >= least) & (rows[first, depth - 1] >= 0)
            yield rows[first[kept], :depth], total[kept]


def compressed(data: bytes) -> bytes:
    """``data`` behind its length."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=1).compress(data, asbytes=True)


def expanded(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def packed(rows: np.ndarray) -> bytes:
    """Rows of numbers, column by column and compressed; small numbers and sorted rows take little room that way."""
    size = 2 if rows.max(initial=0) < 1 << 15 else 4
    return bytes([size]) + compressed(rows.T.astype(f"<i{size}").tobytes())


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(expanded(data[1:]), f"<i{data[0]}").reshape(columns, -1).T


class Beginnings:
    """Beginnings of suffixes that are extended because too many suffixes share them."""

    def __init__(self, groups: int):
        self.groups = groups
        self.shared: set[tuple[str, bytes]] = set()

    def lengths(self, rows: np.ndarray, distinct: np.ndarray, lang: str) -> np.ndarray:
        """Number of words by which each row (sorted) is assigned to a group: one more than its longest shared beginning."""
        length = np.ones(len(rows), np.int64)
        open_rows = np.arange(len(rows))
        for depth in range(1, rows.shape[1]):
            if not len(open_rows):
                break
            begin = rows[open_rows, :depth]
            new = np.append(True, (begin[1:] != begin[:-1]).any(axis=1))
            found = np.array([(lang, b" ".join(distinct[r])) in self.shared for r in begin[new]])
            open_rows = open_rows[found[np.cumsum(new) - 1] & (rows[open_rows, depth] >= 0)]
            length[open_rows] = depth + 1
        return length

    def group_of(self, rows: np.ndarray, distinct: np.ndarray, lang: str) -> np.ndarray:
        """The group of each row (sorted)."""
        length = self.lengths(rows, distinct, lang)
        begin = np.where(np.arange(rows.shape[1]) < length[:, None], rows, -1)
        new = np.append(True, (begin[1:] != begin[:-1]).any(axis=1))
        named = [xxhash.xxh64_intdigest(lang.encode() + b" " + b" ".join(distinct[r[r >= 0]])) % self.groups for r in begin[new]]
        return np.array(named, np.int64)[np.cumsum(new) - 1]


def phrase_counts(texts: DataFrame, depth: int, least: int) -> DataFrame:
    """(lang, words, count) of every word, and of every phrase of at most ``depth`` words found at least ``least`` times.

    ``texts`` has (lang, text). Words are returned whatever their count.
    """

    def by_lang(batches: Iterator[pd.DataFrame], reach: int) -> Iterator[tuple[str, list[bytes], int]]:
        for batch in batches:
            for lang, part in batch.groupby("lang", sort=False):
                for words, starts in suffix_starts(part["text"], reach):
                    yield lang, words, starts

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, starts in by_lang(batches, 1):
            count = Counter(words[:starts])
            count.pop(END, None)
            yield pd.DataFrame([(lang, w.decode("utf-8"), n) for w, n in count.items()], columns=["lang", "phrase", "count"])

    def find_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bit": [bit_of(lang, w.encode("utf-8")) for lang, w in zip(batch["lang"], batch["phrase"])]}, dtype="int64")

    words = texts.mapInPandas(count_words, "lang string, phrase string, count bigint")
    words = checkpointed(words.groupBy("lang", "phrase").agg(F.sum("count").alias("count")))
    frequent = np.zeros(FILTER_BITS // 8, np.uint8)
    common = words.filter(F.col("count") >= least)
    bits = common.select("lang", "phrase").mapInPandas(find_bits, "bit bigint").groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, int(bit & 7))")).alias("bits")).toPandas()
    frequent[bits["byte"].to_numpy(np.int64)] = bits["bits"]
    total = common.agg(F.sum("count")).first()[0] or 0
    room = max(GROUP_SUFFIXES, total // MOST_SHARED)
    beginnings = Beginnings(max(1, -(-total // room)))

    # Beginnings that too many suffixes share, one word longer in each round.
    longer, known = common.select("lang", "phrase", "count"), []
    for length in range(1, depth):
        shared = checkpointed(longer.filter(F.col("count") > room))
        found = {(r["lang"], r["phrase"].encode("utf-8")) for r in shared.select("lang", "phrase").toLocalIterator()}
        if not found:
            break
        beginnings.shared |= found
        known.append(shared)

        def extend(batches: Iterator[pd.DataFrame], length: int = length) -> Iterator[pd.DataFrame]:
            for lang, words, starts in by_lang(batches, length + 1):
                distinct, rows = windows(words, starts, length + 1, lang, frequent)
                shared = np.array([(lang, w) in beginnings.shared for w in distinct])
                rows = rows[shared[rows[:, 0]]]
                rows, counts = leaves(rows, np.ones(len(rows), np.int64))
                kept = np.flatnonzero(beginnings.lengths(rows, distinct, lang) > length) if len(rows) else []
                named = [(lang, b" ".join(distinct[rows[i]]).decode("utf-8"), int(counts[i])) for i in kept]
                yield pd.DataFrame(named, columns=["lang", "phrase", "count"])

        longer = texts.mapInPandas(extend, "lang string, phrase string, count bigint").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, starts in by_lang(batches, depth):
            distinct, rows = windows(words, starts, depth, lang, frequent)
            rows, counts = leaves(rows, np.ones(len(rows), np.int64))
            if not len(rows):
                continue
            group = beginnings.group_of(rows, distinct, lang)
            order = np.argsort(group, kind="stable")
            bounds = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
            out = []
            for i, j in zip(bounds, bounds[1:]):
                part = order[i:j]
                used, local = np.unique(rows[part], return_inverse=True)
                local = local.reshape(-1, depth) - (used[0] < 0)
                out.append((group[part[0]], lang, compressed(b" ".join(distinct[used[used >= 0]])), packed(local), packed(counts[part, None])))
            yield pd.DataFrame(out, columns=["group", "lang", "words", "rows", "counts"])

    def count_group(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for lang, rows in part.groupby("lang", sort=False):
            named = [expanded(w).split(b" ") for w in rows["words"]]
            ids, distinct = pd.factorize(np.array([w for words in named for w in words], dtype=object))
            to_id = np.split(ids.astype(np.int32), np.cumsum([len(w) for w in named])[:-1])
            local = [unpacked(r, depth) for r in rows["rows"]]
            suffixes = np.concatenate([np.append(i, np.int32(-1))[x] for i, x in zip(to_id, local)])  # -1 stays -1
            counts = np.concatenate([unpacked(c, 1)[:, 0] for c in rows["counts"]]).astype(np.int64)
            for nodes, totals in subtree(suffixes, counts, least):
                found += [(lang, b" ".join(distinct[n]).decode("utf-8"), c) for n, c in zip(nodes, totals.tolist())]
        return pd.DataFrame(found, columns=["lang", "phrase", "count"])

    dealt = texts.mapInPandas(deal, "group bigint, lang string, words binary, rows binary, counts binary")
    phrases = dealt.groupBy("group").applyInPandas(count_group, "lang string, phrase string, count bigint")
    for shared in known[1:]:  # its suffixes lie in several groups, each with a part of the count
        phrases = phrases.unionByName(shared)
    phrases = phrases.groupBy("lang", "phrase").agg(F.max("count").alias("count"))
    return checkpointed(words.select("lang", "phrase", "count").unionByName(phrases).withColumn("words", F.split("phrase", " ")))


def collocations(docs: DataFrame, most: int, least: int = 100, depth: int = 5, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` highest-scored phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are split into pieces at punctuation and line ends, and these into words at blanks and
    tabs, A to Z lower-cased. A phrase has two to ``depth`` words in one piece and is found ``a >= least``
    times among the ``n`` words of its language. Cut in two parts that are found ``l`` and ``r`` times,
    it scores ``floor(1000 * a * n / (l * r))``; the cut with the lowest score counts, of equal ones the first.
    Phrases that always stand inside the same longer one are left out. Ranks go by score, then count, then phrase.
    Null texts have no words; a null language is ``und``. A repeated row counts each time.
    """
    counts = phrase_counts(docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")), depth, least)
    total = counts.filter(F.size("words") == 1).groupBy("lang").agg(F.sum("count").alias("n"))
    common = counts.filter(F.col("count") >= least)
    phrases = common.filter(F.size("words") > 1)
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: F.slice("words", at, k))))
    inside = (
        phrases.filter(size > 2).select("lang", F.explode(inner).alias("part"), "count")
        .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("count").alias("longer"))
    )
    own = phrases.join(inside, ["lang", "phrase"], "left").filter("longer is null or longer < count")
    parts = common.select("lang", F.col("phrase").alias("part"), F.col("count").alias("found"))
    cuts = own.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    join = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("first"), join(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    cuts = cuts.join(parts.withColumnsRenamed({"part": "first", "found": "l"}), ["lang", "first"])
    cuts = cuts.join(parts.withColumnsRenamed({"part": "rest", "found": "r"}), ["lang", "rest"]).join(total, "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(38,0)") * wide("a") * wide("n"), wide("l") * wide("r"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = checkpointed(cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # The best of each part of a language first, so that no task sorts all its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(1 + scored.count() // (16 * most)))
    first = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("place") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
