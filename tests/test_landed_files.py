"""Record files that landed as bytes; all contents are made up for the tests."""

import struct

from floodcast.sources.fixed_width import landed_layouts, read_landed_files


def dbase(rows, widths, stated=None, end=b"\x1a"):
    """A dBASE table of text fields; ``rows`` are bytes values by field name, ``widths`` their order and widths."""
    header_len, record_len = 33 + 32 * len(widths), 1 + sum(widths.values())
    head = struct.pack("<B3BIHH20x", 3, 24, 1, 1, len(rows) if stated is None else stated, header_len, record_len)
    fields = b"".join(struct.pack("<11sc4xB15x", name.encode(), b"C", w) for name, w in widths.items())
    body = b"".join(b" " + b"".join(row[name][:w].ljust(w) for name, w in widths.items()) for row in rows)
    return head + fields + b"\r" + body + end


def test_layouts_leftovers_and_broken_transfers(spark):
    rows = [{"GU": f"구{i}".encode("cp949"), "NO": str(i).encode()} for i in range(25)]
    plain = dbase(rows, {"GU": 6, "NO": 3})
    files = {
        1: plain,
        2: dbase(rows, {"NO": 2, "GU": 9}, stated=20),  # five records are left over
        3: plain[: -1 - 10 * 4 - 3],  # broke off inside a record
        4: plain[:70],  # broke off inside the header
        5: dbase([], {"GU": 6}),
        6: dbase([{"GU": "가나".encode("cp949")}, {"GU": b"\xff1"}], {"GU": 3}),  # cut inside a character; a bad byte
        7: b"",
        8: None,
    }
    df = spark.createDataFrame([(i, bytearray(c) if c is not None else None) for i, c in files.items()], "file_id long, content binary")
    found = {}
    for r in read_landed_files(df, records_per_chunk=4).collect():
        found.setdefault(r["file_id"], {})[r["record_no"]] = r["fields"]
    text = {i: {"GU": f"구{i}", "NO": str(i)} for i in range(25)}
    assert found == {
        1: text, 2: {i: text[i] for i in range(20)}, 3: {i: text[i] for i in range(20)}, 6: {0: {"GU": "가"}, 1: {"GU": "�1"}},
    }
    layouts = {r["file_id"]: (r["stated"], r["whole"]) for r in landed_layouts(df).collect()}
    assert layouts == {1: (25, 25), 2: (20, 25), 3: (25, 20), 4: (None, None), 5: (0, 0), 6: (2, 2), 7: (None, None), 8: (None, None)}


def test_one_large_file_is_decoded_by_several_tasks(spark):
    from pyspark.sql import functions as F

    content = dbase([{"NO": str(i).encode()} for i in range(4000)], {"NO": 5})
    df = spark.createDataFrame([(1, bytearray(content))], "file_id long, content binary")
    rows = read_landed_files(df, records_per_chunk=100).withColumn("task", F.spark_partition_id())
    assert rows.select("task").distinct().count() > 2 and rows.select("record_no").distinct().count() == 4000
