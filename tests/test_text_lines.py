"""Raw text files land as numbered lines."""

import os
import tempfile
from encore.sources.lines import read_text_lines


def write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_text_files_are_numbered_per_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "a/0000.txt", "﻿1 10 3\n\n2 11 4\n")
    write(folder, "a/b c+d.txt", "5\tÉcho \r\none\rtwo\r\r\nlast")
    write(folder, "empty.txt", "")
    rows = sorted(tuple(r) for r in read_text_lines(spark, folder).collect())
    assert rows == [
        ("a/0000.txt", 1, "1 10 3"),
        ("a/0000.txt", 2, ""),
        ("a/0000.txt", 3, "2 11 4"),
        ("a/b c+d.txt", 1, "5\tÉcho "),
        ("a/b c+d.txt", 2, "one"),
        ("a/b c+d.txt", 3, "two"),
        ("a/b c+d.txt", 4, ""),
        ("a/b c+d.txt", 5, "last"),
    ]


def test_a_file_read_in_many_blocks_keeps_its_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = ["x" * (i % 7) for i in range(2000)]
    write(folder, "long.txt", "\r\n".join(texts) + "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "501")
    try:
        lines = read_text_lines(spark, folder)
        rows = sorted((r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == list(enumerate(texts, 1))
