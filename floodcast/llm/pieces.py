"""Sampled SentencePiece segmentation and its lossless reverse.

All segmentations of a word into pieces of the vocabulary form a lattice. Going
forward, the lattice sums up the weight of all ways to reach each place; going
backward from the end, a piece is drawn in proportion to the weight of the ways
that end with it. So every segmentation is drawn with its own probability. The
random numbers depend on the row's key only: a rerun gives the same pieces.

Both ways run in numpy for all words of many documents at once; a word that recurs in
them has one lattice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

SPACE = "▁"  # how the vocabulary writes a blank
#: A word with its blank, or the further blanks before it, each cut after 64 characters; line ends stand alone.
WORD = re.compile(" ?[^ \n]{1,64}| {1,64}(?= [^ \n])| {1,64}|\n")
CHUNK_CHARS = 1 << 20
BATCH_WORDS, PART_ROWS = 120_000, 256


def read_pieces(model_file: str) -> list[tuple[bytes | None, float | None]]:
    """The bytes and log probability of each piece id.

    Control pieces, unused ones and those that go on after a word have no bytes; pieces that stand for one byte of a
    character that the vocabulary lacks have no probability.

    Models of the BPE kind hold the rank of a piece instead of its probability; by
    Zipf's law the piece of rank r has one in proportion to 1 / r.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = [model.get_score(i) for i in range(model.get_piece_size())]
    ranked = all(s == int(s) for s in scores)
    found: list[tuple[bytes | None, float | None]] = []
    for i, score in enumerate(scores):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append((bytes([int(piece[3:5], 16)]), None))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or (SPACE in piece[1:] and piece.strip(SPACE)):
            found.append((None, None))
        else:
            found.append((piece.replace(SPACE, " ").encode(), -float(np.log1p(-score)) if ranked else score))
    return found


class Vocabulary:
    """The pieces as a tree of bytes, kept in arrays that are small to send to tasks."""

    def __init__(self, pieces: list[tuple[bytes | None, float | None]], smoothing: float):
        spelled = {data: (i, np.exp(smoothing * score)) for i, (data, score) in enumerate(pieces) if score is not None}
        inner = dict.fromkeys(data[:end] for data in spelled for end in range(len(data)))
        place = {prefix: n for n, prefix in enumerate([*inner, *(data for data in spelled if data not in inner)])}
        self.inner = len(inner)
        self.steps = np.array([(place[p[:-1]], p[-1], n) for p, n in place.items() if p], dtype=np.int32).T
        found = [spelled.get(p, (-1, 0.0)) for p in place]
        self.piece, self.weight = np.array([i for i, _ in found], np.int32), np.array([w for _, w in found])
        self.single = np.zeros(256, np.int32)
        for i, (data, score) in enumerate(pieces):
            if data is not None and score is None:
                self.single[data[0]] = i

    def children(self) -> np.ndarray:
        """(place, byte) -> place one byte further, 0 where no piece goes on."""
        table = np.zeros((len(self.piece), 256), np.int32)[: self.inner]
        table[self.steps[0], self.steps[1]] = self.steps[2]
        return table


class Lattices:
    """The lattices of some words, with the forward sums turned into shares.

    A state is a place in a word that pieces can end at. Its edges are the pieces that
    end there, from ``first`` on: ``sums`` holds the state's number plus the running share
    of each, ``piece`` the piece, ``before`` the state where the piece starts (-1: the start of the word).
    ``last`` is the state at the end of each word.
    """

    def __init__(self, vocabulary: Vocabulary, children: np.ndarray, words: Iterable[str]):
        spelled = [w.encode("utf-8") for w in words]
        text = np.frombuffer(b"".join(spelled), np.uint8)
        lengths = np.fromiter(map(len, spelled), np.int32, len(spelled))
        ends = np.cumsum(lengths, dtype=np.int32)
        limit, offset = np.repeat(ends, lengths), np.arange(len(text), dtype=np.int32) - np.repeat(ends - lengths, lengths)
        # All pieces from every place, one byte more at a time.
        start, at, depth, edges = np.arange(len(text), dtype=np.int32), np.zeros(len(text), np.int32), 0, []
        while len(start):
            at = children[at, text[start + depth]]
            depth += 1
            piece = vocabulary.piece[at]
            full = (at > 0) & (piece >= 0)
            edges.append((start[full], start[full] + depth, piece[full], vocabulary.weight[at[full]]))
            on = (at > 0) & (at < vocabulary.inner) & (start + depth < limit[start])
            start, at = start[on], at[on]
        # A character that is no piece of its own can become its bytes, so every character can be reached.
        first = np.flatnonzero((text & 0xC0) != 0x80)
        after = np.append(first[1:], len(text))
        single = np.zeros(len(text), bool)
        for begin, end, _, _ in edges:
            single[begin[end == np.repeat(after, after - first)[begin]]] = True
        bare = np.flatnonzero(~np.repeat(single[first], after - first)).astype(np.int32)
        rare = np.where((text[bare] & 0xC0) != 0x80, vocabulary.weight[vocabulary.piece >= 0].min(), 1.0)
        edges.append((bare, bare + 1, vocabulary.single[text[bare]], rare))
        start, end, piece, weight = map(np.concatenate, zip(*edges))
        # Forward sums, for all words at once: edges by the place in their word at which they start.
        order = np.argsort(offset[start].astype(np.uint16), kind="stable")
        start, end, piece, weight = start[order], end[order], piece[order], weight[order]
        reach, done = np.zeros(len(text)), 0
        for n, count in enumerate(np.bincount(offset[start]).tolist()):
            part = slice(done, done + count)
            if n:
                weight[part] *= reach[start[part] - 1]
            reach[end[part] - 1] += weight[part]
            done += count
        # By place of the end; two passes over 16 bits each are faster than one sort of the whole numbers.
        order = np.argsort((end & 0xFFFF).astype(np.uint16), kind="stable")
        order = order[np.argsort((end >> 16)[order].astype(np.uint16), kind="stable")]
        start, end, piece, weight = start[order], end[order], piece[order], weight[order]
        closing = np.flatnonzero(np.diff(end, append=-1))
        states = np.full(len(text), -1, np.int32)
        states[end[closing] - 1] = np.arange(len(closing))
        self.sums = np.cumsum(weight / reach[end - 1])
        self.sums[closing] = np.arange(1, len(closing) + 1)
        self.first = np.concatenate([[0], closing[:-1] + 1])
        self.piece, self.before = piece, np.where(offset[start] > 0, states[start - 1], -1)
        self.last = states[ends - 1]


def draws(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) of 26 bits, mixed from each key and the step."""
    z = keys + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (z >> np.uint64(38)).astype(np.float64) / (1 << 26)


def sample_words(vocabulary: Vocabulary, children: np.ndarray, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, one after another, and the number of pieces of each word."""
    which, distinct = pd.factorize(np.array(words, dtype=object))
    lattices = Lattices(vocabulary, children, distinct)
    state, sums, piece, before = lattices.last[which], lattices.sums, lattices.piece, lattices.before
    open_words, lengths, steps = np.arange(len(words)), np.zeros(len(words), np.int64), []
    while len(open_words):
        drawn, edge = state + draws(keys[open_words], len(steps)), lattices.first[state]
        beyond = np.flatnonzero(sums[edge] <= drawn)
        while len(beyond):
            edge[beyond] += 1
            beyond = beyond[sums[edge[beyond]] <= drawn[beyond]]
        steps.append((open_words, piece[edge]))
        lengths[open_words] += 1
        state = before[edge]
        open_words, state = open_words[state >= 0], state[state >= 0]
    ids, last = np.empty(lengths.sum(), np.int32), np.cumsum(lengths) - 1
    for step, (which, found) in enumerate(steps):
        ids[last[which] - step] = found
    return ids, lengths


def chunks(text: str) -> Iterator[str]:
    """The text with its leading blank, in parts of bounded length that start at a blank if there is one."""
    text, start = " " + text, 0
    while len(text) - start > CHUNK_CHARS:
        cut = text.rfind(" ", start + 1, start + CHUNK_CHARS)
        cut = cut if cut > 0 else start + CHUNK_CHARS
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode(vocabulary: Vocabulary, children: np.ndarray, texts: list[str | None], keys: list[int | None]) -> list[np.ndarray | None]:
    """Piece ids of each text, drawn with its key as seed; None where either is missing."""
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    words: list[str] = []
    spans: list[tuple[int, int, int]] = []  # text, number of words, seed

    def flush() -> None:
        count = np.array([n for _, n, _ in spans])
        seeds = np.repeat(np.array([k for _, _, k in spans], dtype=np.uint64), count)
        places = np.arange(len(words), dtype=np.uint64) - np.repeat(np.cumsum(count) - count, count).astype(np.uint64)
        ids, lengths = sample_words(vocabulary, children, words, seeds + places * np.uint64(0xD1342543DE82EF95))
        ends = np.cumsum(lengths)[np.cumsum(count) - 1]
        for (at, _, _), found in zip(spans, np.split(ids, ends[:-1])):
            parts[at].append(found)
        words.clear()
        spans.clear()

    for at, (text, key) in enumerate(zip(texts, keys)):
        if text is None or key is None:
            continue
        for n, chunk in enumerate(chunks(text)):
            found = WORD.findall(chunk)
            words += found
            spans.append((at, len(found), (key + n * 0x632BE59BD9B4E019) % 2**64))
            if len(words) > BATCH_WORDS:
                flush()
    if words:
        flush()
    return [np.concatenate(p) if p else None for p in parts]


def decode(table: list[bytes], ids: Iterable[int]) -> str:
    """The text that the ids were drawn from; ``table`` has the bytes of each piece."""
    return b"".join(map(table.__getitem__, ids))[1:].decode("utf-8")


def encode_texts(docs: DataFrame, model_file: str, key: Column, text_col: str = "text", smoothing: float = 1.0) -> DataFrame:
    """The other columns of ``docs`` with ``piece_ids`` and ``lossless`` in place of the text.

    ``key`` is a long that seeds the draw: rows with one key and text get the same pieces. The ids
    decode to the text exactly, whatever it holds: characters that the vocabulary lacks become
    bytes. ``lossless`` says that this was tried and held. An empty text is the piece of one
    blank; a null text or key gives null in both. ``smoothing`` below 1 draws rarer
    segmentations more often. Tasks pass rows on in small parts, so their memory stays small.
    """
    pieces = read_pieces(model_file)
    vocabulary, table = Vocabulary(pieces, smoothing), [data or b"" for data, _ in pieces]
    others = [c for c in docs.columns if c not in (text_col, "piece_ids", "lossless")]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children = vocabulary.children()
        for batch in batches:
            for start in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(start, PART_ROWS)
                *columns, texts, keys = part.columns
                texts = texts.to_pylist()
                ids = encode(vocabulary, children, texts, keys.to_pylist())
                held = [None if i is None else decode(table, i.tolist()) == t for i, t in zip(ids, texts)]
                found = [pa.array(ids, pa.list_(pa.int32())), pa.array(held, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*columns, *found], [*others, "piece_ids", "lossless"])

    rows = docs.select(*others, F.col(text_col).alias("__text"), key.cast("bigint").alias("__key"))
    schema = StructType([*rows.schema.fields[:-2], StructField("piece_ids", ArrayType(IntegerType())), StructField("lossless", BooleanType())])
    return rows.mapInArrow(encode_batches, schema)


def decoder(model_file: str):
    """A function of a column of piece ids that gives the text they were drawn from; null gives null."""
    table = [data or b"" for data, _ in read_pieces(model_file)]

    @F.pandas_udf("string")
    def decode_column(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else decode(table, x.tolist()))

    return decode_column


def row_key(*columns: str | Column, seed: int = 0) -> Column:
    """A seed for each row from columns that identify it."""
    return F.xxhash64(F.lit(seed), *columns)
