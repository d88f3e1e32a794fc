"""Removal of lines that many documents share, with DataFrame functions only.

Lines become hashes of their keys. The hashes are range-partitioned and sorted by
document and position, so that a stream over each range sees the first occurrence
of a line in every document; those are counted. What comes back is not text but a
bitmap of lines per document, which is applied to the documents in one join.

A very frequent line doesn't end up in one task: documents are dealt to
``SHARDS`` ranges per hash, and only counts of the ranges are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodcast.llm.common import SPACES, ascii_lower

SHARDS = 32
WORD_BITS = 64


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_occurrences(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """(hash_a, hash_b, shard, doc, text_hash, position) of every line whose key has ``min_chars`` code points.

    The key is the line without surrounding white space, A to Z lower-cased; two
    64-bit hashes stand for it.
    """
    lines = docs.select(
        F.col(id_col).alias("doc"),
        F.xxhash64(text_col).alias("text_hash"),
        F.posexplode(split_lines(ascii_lower(F.col(text_col)))).alias("position", "line"),
    )
    keys = lines.withColumn("line", F.btrim("line", F.lit(SPACES))).filter(F.char_length("line") >= min_chars)
    return keys.select(
        F.xxhash64("line").alias("hash_a"),
        F.xxhash64(F.lit(1), "line").alias("hash_b"),
        F.pmod(F.xxhash64("doc"), F.lit(SHARDS)).cast("int").alias("shard"),
        "doc",
        "text_hash",
        "position",
    )


def dropped_line_bitmaps(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False
) -> DataFrame:
    """Bitmaps of the lines to drop: those whose key is found in at least ``min_documents`` documents.

    With ``keep_first`` the document with the smallest id of them keeps the line.
    Returns (doc, text_hash, dropped array<bigint>) for documents that lose a line.
    Line ``i`` is bit ``i % 64`` of word ``i / 64``; words after the last set bit are left out.
    """
    places = ["hash_a", "hash_b", "shard"]
    occurrences = line_occurrences(docs, min_chars, id_col, text_col).repartitionByRange(*places)
    stream = Window.partitionBy(*places).orderBy("doc", "position")
    seen = F.lag(F.struct("doc")).over(stream)
    marked = occurrences.withColumn("first", seen.isNull() | ~seen["doc"].eqNullSafe(F.col("doc")))
    one_bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))
    # The join back goes by shard too, so that a very frequent line is not one task there either.
    shards = F.filter(F.sequence(F.lit(0), F.lit(SHARDS - 1)), lambda shard: F.getbit(F.col("shards"), shard) == 1)
    frequent = (
        marked.groupBy("hash_a", "hash_b")
        .agg(F.count_if("first").alias("documents"), F.bit_or(one_bit(F.col("shard"))).alias("shards"), F.min("doc").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
        .select("hash_a", "hash_b", F.explode(shards).alias("shard"), "keeper")
    )
    if keep_first:
        dropped = occurrences.join(frequent, places).filter(~F.col("doc").eqNullSafe(F.col("keeper")))
    else:
        dropped = occurrences.join(frequent, places, "left_semi")
    word = F.floor(F.col("position") / WORD_BITS).cast("int")
    bit = one_bit(F.col("position") % WORD_BITS)
    words = (
        dropped.groupBy("doc", "text_hash", word.alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    sparse = words.groupBy("doc", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
    # Fill the gaps between the words that have a bit set.
    before = lambda i: F.coalesce(F.get(F.col("words"), i - 1)["word"], F.lit(-1))
    dense = F.flatten(
        F.transform(
            "words",
            lambda w, i: F.concat(
                F.array_repeat(F.lit(0).cast("bigint"), w["word"] - before(i) - 1), F.array(w["bits"])
            ),
        )
    )
    return sparse.select("doc", "text_hash", dense.alias("dropped"))


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False
) -> DataFrame:
    """``docs`` without the lines found in many documents.

    A line counts once per document id, however often it stands there and however
    often the row is repeated; all its occurrences go. With ``keep_first`` they stay in
    the document with the smallest id that has the line, so its content isn't lost. Adds ``n_lines`` (before
    dropping) and ``n_dropped``. Other columns stay as they are. A null or empty text
    is one empty line and comes back as an empty text; lines with keys of fewer than
    ``min_chars`` code points always stay. Rows with a null id count as one document.
    """
    bitmaps = dropped_line_bitmaps(docs, min_documents, min_chars, id_col, text_col, keep_first)
    bitmaps = bitmaps.select(*(F.col(c).alias(f"__{c}") for c in bitmaps.columns))
    joined = docs.join(
        bitmaps,
        F.col(id_col).eqNullSafe(F.col("__doc")) & (F.xxhash64(text_col) == F.col("__text_hash")),
        "left",
    )
    word_of = lambda i: F.coalesce(F.get(F.col("__dropped"), F.floor(i / WORD_BITS).cast("int")), F.lit(0))
    is_kept = lambda _, i: F.getbit(word_of(i), i % WORD_BITS) == 0
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = F.when(F.col("__dropped").isNull(), text).otherwise(
        F.array_join(F.filter(split_lines(F.col(text_col)), is_kept), "\n")
    )
    dropped = F.aggregate(
        F.coalesce("__dropped", F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda n, w: n + F.bit_count(w)
    )
    found = {
        "n_lines": F.size(split_lines(F.col(text_col))).cast("bigint"),
        "n_dropped": dropped,
        text_col: kept,
    }
    return joined.withColumns(found).drop("__doc", "__text_hash", "__dropped")
