"""Reader for legacy fixed-width record files (dBASE layout) in a legacy charset.

Layout: a 32-byte little-endian header (record count at byte 4, header length
at byte 8, record length at byte 10), 32-byte field descriptors (name, type,
width) up to a 0x0D terminator, then fixed-width records, each starting with a
one-byte deletion flag. Character fields wider than 255 bytes keep the high
byte of their width in the descriptor's decimal-count byte.

The read is a Spark job throughout: one task per file reads its header, the
records are cut into chunks of ``records_per_chunk``, and each task seeks to
its chunk and decodes only those bytes, so one large file is spread over many
tasks. Files must sit on storage that every executor can read. Files that landed
in a table as bytes are cut into the same chunks by Spark. The deletion
flag is reported, not used to drop rows. Text is decoded with ``charset``
(bad bytes replaced, a character cut off at the end left out) and stripped of
padding blanks.
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER_SCHEMA = "path string, n_records long, header_len int, record_len int, fields string"
RECORD_SCHEMA = "path string, record_no long, deleted boolean, fields map<string,string>"


def parse_header(head: bytes) -> tuple[int, int, int, list[tuple[str, int, int]]]:
    """(records, header length, record length, [(name, offset, width)]) of a file header."""
    n_records, header_len, record_len = struct.unpack("<IHH", head[4:12])
    fields = []
    offset = 1
    pos = 32
    while pos + 32 <= len(head) and head[pos] != 0x0D:
        desc = head[pos : pos + 32]
        name = desc[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
        ftype = chr(desc[11])
        width = desc[16] + (desc[17] * 256 if ftype == "C" else 0)
        fields.append((name, offset, width))
        offset += width
        pos += 32
    return n_records, header_len, record_len, fields


def _fields(spec: str) -> list[tuple[str, int, int]]:
    """Fields of a header as ``_spec`` wrote them."""
    items = [item.rsplit(",", 2) for item in spec.split(";") if item]
    return [(name, int(offset), int(width)) for name, offset, width in items]


def _spec(fields: list[tuple[str, int, int]]) -> str:
    return ";".join(f"{name},{offset},{width}" for name, offset, width in fields)


def records_in(blob: bytes, record_len: int, fields: list[tuple[str, int, int]], charset: str):
    """(deleted, field name -> text) of every whole record in ``blob``."""
    decoder = codecs.getincrementaldecoder(charset)
    for at in range(0, len(blob) - record_len + 1, record_len):
        record = blob[at : at + record_len]
        yield record[:1] == b"*", {name: decoder("replace").decode(record[o : o + w]).strip() for name, o, w in fields}


def _headers(batches):
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            with open(path, "rb") as fh:
                head = fh.read(32)
                header_len = struct.unpack("<H", head[8:10])[0]
                head += fh.read(max(0, header_len - 32))
            n, hl, rl, fields = parse_header(head)
            out.append((path, n, hl, rl, _spec(fields)))
        yield pd.DataFrame(out, columns=["path", "n_records", "header_len", "record_len", "fields"])


def _decode(charset: str):
    def run(batches):
        for pdf in batches:
            rows = []
            for path, start, count, hl, rl, spec in zip(
                pdf["path"], pdf["start"], pdf["count"], pdf["header_len"], pdf["record_len"], pdf["fields"]
            ):
                with open(path, "rb") as fh:
                    fh.seek(int(hl) + int(start) * int(rl))
                    blob = fh.read(int(count) * int(rl))
                found = records_in(blob, int(rl), _fields(spec), charset)
                rows += [(path, int(start) + i, deleted, values) for i, (deleted, values) in enumerate(found)]
            yield pd.DataFrame(rows, columns=["path", "record_no", "deleted", "fields"])

    return run


def read_fixed_width(
    spark: SparkSession, paths: Sequence[str], charset: str = "cp949", records_per_chunk: int = 10_000
) -> DataFrame:
    """All records of the files: path, record number, deletion flag and a map of field name -> text."""
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, min(len(paths), 64)))
    headers = files.mapInPandas(_headers, HEADER_SCHEMA)
    chunks = headers.select(
        "path", "header_len", "record_len", "fields", "n_records",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_records") - 1, F.lit(0).cast("long")),
                       F.lit(records_per_chunk).cast("long"))
        ).alias("start"),
    ).where(F.col("n_records") > 0)
    chunks = chunks.withColumn("count", F.least(F.lit(records_per_chunk), F.col("n_records") - F.col("start")))
    # An explicit number keeps adaptive execution from merging the short list into one task.
    chunks = chunks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "start")
    return chunks.select("path", "start", "count", "header_len", "record_len", "fields").mapInPandas(
        _decode(charset), RECORD_SCHEMA
    )


#: The longest header: its length is a number of two bytes.
MAX_HEADER = 65_535
LAYOUT = "stated long, header_len int, record_len int, fields string"


def _layouts(heads: pd.Series) -> pd.DataFrame:
    rows = []
    for head in heads:
        layout = (None, None, None, None)
        if head is not None and len(head) >= 32:
            stated, header_len, record_len, fields = parse_header(head)
            end = max((offset + width for _, offset, width in fields), default=0)
            if fields and len(head) >= header_len and record_len >= end:
                layout = (stated, header_len, record_len, _spec(fields))
        rows.append(layout)
    return pd.DataFrame(rows, columns=["stated", "header_len", "record_len", "fields"]).astype(object)


def landed_layouts(files: DataFrame) -> DataFrame:
    """Add the layout of each landed file (``content`` as bytes) and how many records it has.

    ``stated`` is the number of records in the header, ``whole`` how many complete ones follow it.
    All are null if the header is incomplete or doesn't fit its fields.
    """
    x = files.withColumn("_h", F.pandas_udf(_layouts, LAYOUT)(F.substring("content", 1, MAX_HEADER)))
    x = x.select(*files.columns, "_h.*")
    room = F.greatest(F.length("content") - F.col("header_len"), F.lit(0))
    return x.withColumn("whole", F.floor(room / F.col("record_len")))


def read_landed_files(files: DataFrame, charset: str = "cp949", records_per_chunk: int = 10_000, tasks: int | None = None) -> DataFrame:
    """Records of files that landed as bytes (file_id, content): file, record number, deletion flag, fields.

    Layouts may differ between files. What follows the stated number of records is left over from
    earlier versions of a file and isn't read; of a file that broke off, the complete records are.
    Files are cut into chunks, so a large one is decoded by many tasks (``tasks`` in all, by
    default the session's number of shuffle partitions).
    """
    x = landed_layouts(files.select("file_id", "content"))
    n = F.least("stated", "whole")
    size = F.col("record_len")
    chunk = lambda start: F.struct(
        start.alias("start"),
        F.substring(
            F.col("content"), (F.col("header_len") + start * size + 1).cast("int"),
            (F.least(n - start, F.lit(records_per_chunk)) * size).cast("int"),
        ).alias("blob"),
    )
    starts = F.sequence(F.lit(0).cast("long"), n - 1, F.lit(records_per_chunk).cast("long"))
    x = x.where(n > 0).select("file_id", "record_len", "fields", F.explode(F.transform(starts, chunk)).alias("c"))
    tasks = tasks or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def decode(batches):
        for pdf in batches:
            for file_id, record_len, spec, start, blob in pdf.itertuples(index=False):
                found = records_in(blob, int(record_len), _fields(spec), charset)
                rows = [(file_id, start + i, deleted, values) for i, (deleted, values) in enumerate(found)]
                yield pd.DataFrame(rows, columns=["file_id", "record_no", "deleted", "fields"])

    chunks = x.select("file_id", "record_len", "fields", "c.start", "c.blob").repartition(tasks, "file_id", "start")
    return chunks.mapInPandas(decode, "file_id long, record_no long, deleted boolean, fields map<string,string>")
