"""Small document tables with odd rows, and the words they are made of."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at string, kept string, `a.name` int"


@pytest.fixture(scope="session")
def make_docs(spark, tmp_path_factory):
    """Writes (doc_id, text, lang, source) rows as a table that also has columns with clashing names."""

    def make(rows):
        full = [(*row, *[None] * (4 - len(row)), 0, "x", "y", 1) for row in rows]
        path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
        spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Copies, near copies, shared passages, NULLs, repeated rows and ids, an empty and a very long text."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefgéßñ", k=draw.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(draw.choices(vocabulary, k=n))

    shared, phrase = prose(40), prose(13)
    rows = [(i, prose(draw.randint(1, 120)), "en", f"s{i % 4}") for i in range(60)]
    rows += [(100 + i, f"{prose(20)} {shared} {prose(9)}\n{phrase}\t{prose(5)}", "en", "s0") for i in range(12)]
    rows += [(200 + i, rows[5][1].upper() if i % 2 else rows[5][1], "en", None) for i in range(9)]
    long = prose(9000)
    rows += [(300, long, "en", "s1"), (301, long + " end", "en", "s1"), (302, "la la " * 300, "en", "s2")]
    rows += [(400, None, None, None), (401, "", None, "s1"), (402, " \n ", "en", ""), (None, rows[3][1], "en", "s3")]
    return rows + [rows[7], rows[7], (8, "another text with a used id", "en", "s1"), (None, None, None, None)]
