"""Alignment of the tokens that two tokenizers make of the same text.

One tokenizer is a byte-level BPE, the other a SentencePiece model with byte fallback.
Both report where each token lies in the text. These spans give coarse cuts: places
where a token of each ends. Tokens that share a character have no span of their own, so
stretches with such tokens are cut again by the bytes that each token stands for.

A single blank between two other characters always starts a new token in both
vocabularies. Texts are split there, and each distinct part is encoded once per task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

#: The only blank between two characters that aren't white space, and any longer white space.
SINGLE_BLANK, SPACES = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s\s")
PART_CHARS, CACHED_CHARS = 1 << 16, 1 << 22
BLANK = "▁"
ALIGNED = StructType().add("n_a", "long").add("n_b", "long").add("groups", "string").add("links", ArrayType(LongType()))

#: Written between tokens of one side, between the sides, between groups and between parts.
SEPARATORS = ",|;\n"


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Such vocabularies write printable bytes as their Latin-1 character and the others, in
    ascending order, as the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        tokens[i] = bytes(to_byte[c] for c in entry if c in to_byte)
    return tokens


def piece_tokens(model: sentencepiece_model_pb2.ModelProto) -> list[bytes]:
    """The bytes of each piece of a SentencePiece model; control pieces have none."""
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    plain = lambda p: bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else p.piece.replace(BLANK, " ").encode()
    return [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else plain(p) for p in model.pieces]


def token_ends(begin: np.ndarray, end: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes of the text.

    ``begin`` and ``end`` are the spans that a tokenizer reports. A span that is empty or
    overlaps the next one belongs to a token inside a character; such a token ends
    where the bytes of all tokens so far (``lengths``) do.
    """
    exact = (begin < end) & (end == np.append(begin[1:], end[-1:]))
    return np.where(exact, end, np.cumsum(lengths))


class Aligner:
    """Both tokenizers with a cache of aligned parts of texts.

    A part is what stands between two single blanks. Each has a blank before it, also
    the first one, since both tokenizers read a blank before the text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        model = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        self.bytes = byte_level_tokens(self.a.get_vocab(with_added_tokens=False)), piece_tokens(model)
        self.lengths = tuple(np.array([len(token) for token in table]) for table in self.bytes)
        settings = json.loads(byte_level)["pre_tokenizer"] or {}
        crossing = any(BLANK in p.piece.lstrip(BLANK) for p in model.pieces)
        self.splits = settings.get("type") == "ByteLevel" and not settings.get("add_prefix_space") and not crossing
        self.cache: dict[str, tuple | None] = {}
        self.cached = 0

    def parts(self, text: str) -> Iterator[list[str]]:
        """The parts of the text, in lists of bounded size."""
        start = 0
        while self.splits and (place := SINGLE_BLANK.search(text, start + PART_CHARS)):
            yield self.split(text[start : place.start()])
            start = place.end()
        yield self.split(text[start:])

    def split(self, text: str) -> list[str]:
        if not self.splits:
            return [text]
        plain = not SPACES.search(text) and text.strip() == text
        return text.split(" ") if plain else SINGLE_BLANK.split(text)

    def give_back(self, parts: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> bool:
        """Whether the tokens of both sides have exactly the bytes of the parts, each after a blank."""
        data = "".join([" " + p for p in parts]).encode()
        joined = (b"".join([table[i] for ids in found for i in ids]) for table, found in zip(self.bytes, (a_ids, b_ids)))
        return all(found == data for found in joined)

    def align(self, parts: list[str]) -> dict[str, tuple[int, int, str, bytes] | None]:
        """Token counts, groups and links of each part; None for one whose bytes a tokenizer doesn't give back."""
        a_tokens = [(e.ids, e.offsets) for e in self.a.encode_batch([" " + p for p in parts], add_special_tokens=False)]
        b_tokens = [(e["ids"], e["offsets"]) for e in self.b.encode(parts, return_type="offset_mapping", num_threads=1)]
        result = dict.fromkeys(parts)
        if not self.give_back(parts, [x[0] for x in a_tokens], [x[0] for x in b_tokens]):
            kept = [x for x in zip(parts, a_tokens, b_tokens) if self.give_back([x[0]], [x[1][0]], [x[2][0]])]
            if not kept:
                return result
            parts, a_tokens, b_tokens = zip(*kept)
        letters = np.frombuffer("".join([" " + p for p in parts]).encode("utf-32-le"), np.uint32)
        to_byte = np.concatenate([[0], np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))])
        first = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])  # character of each part, in all of them
        starts = to_byte[first]

        def flat(tokens: list[tuple], lengths: np.ndarray, missing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Ids, byte ends and tokens of each part; spans of a tokenizer that adds the blank itself lack a character."""
            number = np.array([len(ids) for ids, _ in tokens])
            ids = np.fromiter(chain.from_iterable(ids for ids, _ in tokens), np.int64, number.sum())
            spans = np.fromiter(chain.from_iterable(chain.from_iterable(o for _, o in tokens)), np.int64, 2 * len(ids)).reshape(-1, 2)
            spans = to_byte[spans + missing * (spans > 0) + np.repeat(first, number)[:, None]]
            return ids, token_ends(spans[:, 0], spans[:, 1], lengths[ids]), number

        (a, a_ends, n_a), (b, b_ends, n_b) = flat(a_tokens, self.lengths[0], 0), flat(b_tokens, self.lengths[1], 1)
        ends_b = np.zeros(to_byte[-1] + 1, bool)
        ends_b[b_ends] = True
        shared = a_ends[ends_b[a_ends]]
        # All tokens in the order of the groups, those of the first tokenizer first, each after its separator.
        ids = np.concatenate([a, b])
        side = np.repeat([0, 1], [len(a), len(b)])
        group = np.searchsorted(shared, np.concatenate([a_ends, b_ends]))
        order = np.lexsort((side, group))
        ids, side, group = ids[order], side[order], group[order]
        separator = np.where(np.diff(group, prepend=-1) > 0, 2, np.diff(side, prepend=1) > 0)
        new_part = np.searchsorted(shared, starts, "right")  # the first group of each part
        separator[np.searchsorted(group, new_part)] = 3
        written = "".join([SEPARATORS[s] + str(i) for s, i in zip(separator.tolist(), ids.tolist())])
        last = lambda ends, names: names[np.searchsorted(ends, shared)].astype(np.int64)
        links = ((last(a_ends, a) << 32) | last(b_ends, b)).tobytes()
        bounds = [*(new_part * 8).tolist(), len(links)]
        linked = [links[i:j] for i, j in zip(bounds, bounds[1:])]
        return result | dict(zip(parts, zip(n_a.tolist(), n_b.tolist(), written[1:].split(SEPARATORS[3]), linked)))

    def aligned(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """Token counts, groups and links (as the bytes of longs) of whole texts."""
        found: list[list[tuple] | None] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []

        def finish() -> None:
            if self.cached > CACHED_CHARS:
                self.cache, self.cached = {}, 0
            if missing := list({p for _, parts in waiting for p in parts}.difference(self.cache)):
                self.cache |= self.align(missing)
                self.cached += sum(map(len, missing))
            for at, parts in waiting:
                aligned = [self.cache[p] for p in parts]
                if None in aligned:
                    found[at] = None
                elif found[at] is not None:
                    n_a, n_b, groups, links = zip(*aligned)
                    found[at].append((sum(n_a), sum(n_b), ";".join(groups), b"".join(links)))
            waiting.clear()

        size = 0
        for at, text in enumerate(texts):
            for parts in self.parts(text) if text else ():
                waiting.append((at, parts))
                size += sum(map(len, parts))
                if size > PART_CHARS:
                    finish()
                    size = 0
        finish()
        none = (0, 0, "", b"")
        joined = lambda n_a, n_b, groups, links: (sum(n_a), sum(n_b), ";".join(groups), b"".join(links))
        return [joined(*zip(*rows)) if rows else none for rows in found]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the aligned tokens of both tokenizers in place of the text.

    Both encode a blank and the text, without special tokens. ``n_a`` and ``n_b`` count the tokens;
    ``groups`` lists them between the places where a token of each ends, such as
    ``a1,a2|b1;a3|b2,b3``; ``links`` has for each group its last two tokens, which end
    together, as ``a * 2**32 + b``. A null or empty text has no tokens, nor has one that a
    tokenizer doesn't give back byte by byte. Columns that are named like the new ones are replaced.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        byte_level, pieces = a.read(), b.read()
    new = ALIGNED.names
    others = [c for c in docs.columns if c not in (text_col, *new)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks already use all cores; threads of the tokenizer would only keep memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            # Parts of a batch with a bounded number of characters, but for a single long text.
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.columns[-1]), 0).to_numpy(zero_copy_only=False)) // (2 * PART_CHARS)
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for start, end in zip(bounds, bounds[1:]):
                *columns, texts = batch.slice(start, end - start).columns
                n_a, n_b, groups, links = zip(*aligner.aligned(texts.to_pylist()))
                offsets = np.cumsum([0, *(len(x) // 8 for x in links)])
                joined = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))
                found = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), joined]
                yield pa.RecordBatch.from_arrays([*columns, *found], [*others, *new])

    rows = docs.select(*others, F.col(text_col).alias("__text"))
    return rows.mapInArrow(align, StructType([*rows.schema.fields[:-1], *ALIGNED.fields]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, count): how often each pair of tokens ends together in the whole corpus.

    Of two such tokens one is the end of the other, so there are at most as many pairs as the
    tokens of both vocabularies have bytes, twice that with byte pieces, whatever the size of the corpus.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").count()


def support(counts: DataFrame) -> Column:
    """Struct of ``n_best`` and ``count_sum`` for the column ``links``.

    ``n_best`` counts the links whose pair is the most frequent one of its second token, ties
    included; ``count_sum`` adds up the counts of all links.
    """
    table = counts.orderBy("link").toPandas()  # bounded by the vocabularies, see link_counts
    links, count = table["link"].to_numpy(np.int64), table["count"].to_numpy(np.int64)
    second = links & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, count)
    best = count == most[second]

    @F.pandas_udf("n_best bigint, count_sum bigint")
    def of_links(column: pd.Series) -> pd.DataFrame:
        found = []
        for row in column:
            at = np.searchsorted(links, row)
            found.append((int(best[at].sum()), int(count[at].sum())))
        return pd.DataFrame(found, columns=["n_best", "count_sum"])

    return of_links("links")
