"""WARC archives: writing pages as records, and reading records back from any part of a file.

The format has no index, and a payload may hold the line that starts a record. So
tasks look for that line in chunks of the files and emit, for each place, where the
record that would start there ends. Only what can be reached from the start of the file
is a record: chains are followed by pointer jumping, first within chunks and then
across them, and each chunk is read from the first true record in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed

MAGIC = b"WARC/1.0\r\n"
CHUNK_BYTES = 16 << 20
HEADER_BYTES = 4096  # read at first; a longer header takes further reads
BATCH_BYTES = 4 << 20
#: Revisits (two ids and a digest each) up to which their list is sent to all tasks; beyond it the pages are shuffled.
SMALL_LIST = 200_000
#: Tasks that read archives at most; each reads one chunk after another.
MOST_TASKS = 50_000


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page below ``path``, which must not exist, as uncompressed WARC files.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is a response record, the others are revisit records that refer to it and hold only the
    HTTP header. A null html is an empty payload; a null url leaves the target out, and
    control characters in it are written as blanks. Rows that repeat an id and its payload are all written
    alike. Each file is committed as a whole, so a lost task leaves no part of one.
    """
    html = F.coalesce(html_col, F.lit(""))
    payloads = pages.select(F.col(id_col).alias("id"), F.octet_length(html).alias("bytes"), F.sha2(html, 256).alias("digest"))
    large = checkpointed(payloads.filter((F.col("bytes") >= least_bytes) & F.col("id").isNotNull()))
    first = large.groupBy("digest").agg(F.min("id").alias("response"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = checkpointed(large.join(first, "digest").filter("id <> response").select("id", "response", "digest").distinct())
    if revisits.count() <= SMALL_LIST:
        revisits = F.broadcast(revisits)
    digest = F.sha2(F.coalesce(html_col, F.lit("")), 256)
    rows = pages.withColumn("__digest", digest).join(
        revisits.select(F.col("id").alias("__id"), F.col("response").alias("__response"), F.col("digest").alias("__same")),
        (F.col(id_col) == F.col("__id")) & (F.col("__digest") == F.col("__same")), "left",
    )
    is_revisit = F.col("__response").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length(html).cast("string")), F.lit("\r\n"),
    )
    block = F.concat(http, F.when(is_revisit, "").otherwise(html))
    record = F.concat(
        F.lit(MAGIC.decode()),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(id_col)),
        line("WARC-Date", F.lit(date)),
        optional("WARC-Target-URI", F.regexp_replace(url_col, r"\p{Cntrl}", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("__digest"))),
        F.when(is_revisit, line("WARC-Refers-To", record_id("__response"))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n\r"),  # the writer ends each row with the last line feed
    )
    rows.select(record.alias("value")).write.text(path)


def open_file(path: str):
    """A file on any storage, for reading at any place."""
    system, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6] != "/" else path)
    return system.open_input_file(name)


def header_at(file, start: int) -> tuple[dict[str, str], int] | None:
    """Fields of the record header at ``start``, however long, and where its block begins.

    None if there is no whole header, or if the record would end beyond the file: then it is
    cut off, or a payload holds this line.
    """
    left = max(0, file.size() - start)
    data = file.read_at(min(HEADER_BYTES, left), start)
    if not data.startswith(MAGIC):
        return None
    while (end := data.find(b"\r\n\r\n")) < 0:
        if len(data) == left:
            return None
        data += file.read_at(min(len(data), left - len(data)), start + len(data))
    lines = data[:end].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    length = fields.get("content-length", "").lstrip("0") or "0" * ("content-length" in fields)
    if not (length.isascii() and length.isdecimal() and len(length) < 19) or start + end + 8 + int(length) > file.size():
        return None
    return fields | {"content-length": length}, start + end + 4


def candidates(path: str, begin: int, end: int) -> pd.DataFrame:
    """(path, start, leaves): places in a chunk where a record may start, and where its chain leaves the chunk."""
    with open_file(path) as file:
        data = file.read_at(min(end + len(MAGIC) - 1, file.size()) - begin, begin)
        starts, at = [], data.find(MAGIC)
        while at >= 0:
            starts.append(begin + at)
            at = data.find(MAGIC, at + 1)
        found = [(s, h[1] + int(h[0]["content-length"]) + 4) for s in starts if (h := header_at(file, s))]
    if not found:
        return pd.DataFrame()
    start, follows = np.array(found, dtype=np.int64).T
    place = np.minimum(np.searchsorted(start, follows), len(start) - 1)
    jump = np.where(start[place] == follows, place, np.arange(len(start)))
    while (further := jump[jump]).tolist() != jump.tolist():
        jump = further
    leaves = follows[jump]
    keep = leaves >= end  # others end at a place inside the chunk where no record starts
    return pd.DataFrame({"path": path, "start": start[keep], "leaves": leaves[keep]})


def records_from(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records that begin between ``start`` and ``end``, read one after another; one that is cut off isn't returned."""
    with open_file(path) as file:
        while start < end and (head := header_at(file, start)):
            fields, block = head
            length = int(fields["content-length"])
            http, _, payload = file.read_at(length, block).partition(b"\r\n\r\n")
            sizes = [x.partition(b":")[2] for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
            yield (
                path, start, fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                fields.get("warc-payload-digest"), int(sizes[0]) if sizes else len(payload), payload,
            )
            start = block + length + 4


RECORDS = (
    "path string, offset bigint, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the uncompressed WARC files below ``path``, with the columns of ``RECORDS``.

    ``payload`` is what the record holds after its HTTP header; ``payload_bytes`` is the length
    that this header states, which for a revisit is that of the page it refers to. Reading
    a file stops at a record that is cut off or that no record follows. Fields that a record
    lacks are null; empty files have no records.
    """
    files = checkpointed(spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0"))
    number = F.ceil(F.col("length") / chunk_bytes)
    most, tasks = files.agg(F.coalesce(F.max(number), F.lit(1)), F.least(F.coalesce(F.sum(number), F.lit(1)), F.lit(MOST_TASKS))).first()
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(chunk_bytes).cast("bigint"))
    chunks = files.select("path", F.explode(starts).alias("begin"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, begin in zip(batch["path"], batch["begin"]):
                if len(found := candidates(name, begin, begin + chunk_bytes)):
                    yield found

    spread = chunks.repartition(tasks, "path", "begin")
    hops = checkpointed(spread.mapInPandas(find, "path string, start bigint, leaves bigint"))
    reached = files.select("path", F.lit(0).cast("bigint").alias("start"))
    for _ in range(math.ceil(math.log2(most))):
        further = reached.join(hops, ["path", "start"]).select("path", F.col("leaves").alias("start"))
        reached = checkpointed(reached.unionByName(further).distinct())
        after = hops.select("path", F.col("start").alias("leaves"), F.col("leaves").alias("then"))
        hops = checkpointed(hops.join(after, ["path", "leaves"]).select("path", "start", F.col("then").alias("leaves")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows, size = [c.split()[0] for c in RECORDS.split(", ")], [], 0
        for batch in batches:
            for name, start in zip(batch["path"], batch["start"]):
                for record in records_from(name, start, (start // chunk_bytes + 1) * chunk_bytes):
                    rows.append(record)
                    size += len(record[-1]) + len(record[4] or "")
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return reached.repartition(tasks, "path", "start").mapInPandas(read, RECORDS)
