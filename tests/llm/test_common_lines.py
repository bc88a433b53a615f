"""Shared lines against plain Python."""

import hashlib
import os
from collections import defaultdict

import pytest

from cauce.llm import common_lines

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    """``{doc_id: (n_lines, n_dropped, kept text)}`` of distinct identifiers."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(LOWER)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(SPACE).translate(LOWER)
            if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i:
                kept.append(line)
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture(scope="module")
def rows():
    # Made-up lines: a shared notice in several spellings, a line of two documents only, short and accented ones.
    notice, pair, short = "All rights reserved by nobody", "a line that two documents have", "nineteen characters"
    texts = {
        1: f"{notice}\nfirst\n  {notice.upper()}\t\n",
        2: f"second\r\n{notice}  \r\n{pair}\n{short}",
        3: f"{pair}\n{notice}\n{notice}\nthird\n{short}",
        4: f"{short}\nÉTÉ à la campagne, déjà vu\n\n",
        5: "été à la campagne, déjà vu",
        6: None,
        7: "",
        8: "\n" * 200 + notice + "\nlast\n" + "x" * 30,
        9: "\n".join(["x" * 30] * 130 + ["end"]),
        10: "x" * 30,
    }
    return list(texts.items())


def test_shared_lines_stay_in_the_last_document_only(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = expected(rows)
    measured = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in common_lines.measure_lines(docs).collect()}
    assert measured == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in want.items()}
    assert want[9][1] == 130 and want[1][1] == 2
    assert {r.doc_id: r.text for r in common_lines.drop_lines(docs).collect()} == {i: text for i, (_, _, text) in want.items()}


def test_other_columns_stay_whatever_their_names(spark, rows):
    names = ["row", "dropped", "bits", "high", "low", "last", "position", "kept_text", "mask_id"]
    wide = spark.createDataFrame([(*r, *names) for r in rows], ["doc_id", "text", *names])
    out = common_lines.drop_lines(wide)
    assert out.columns == wide.columns and {tuple(r)[2:] for r in out.collect()} == {tuple(names)}


def test_rows_of_one_identifier_are_one_document(spark):
    line = "a line of a document given twice"
    docs = spark.createDataFrame([(1, line), (1, line), (1, line + "\nmore"), (2, line), (None, line)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_lines, r.n_dropped) for r in common_lines.measure_lines(docs).collect())
    assert got == [(0, 1, 1), (1, 1, 1), (1, 1, 1), (1, 2, 1), (2, 1, 0)]


def test_no_documents(spark):
    assert common_lines.measure_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table_matches_plain_python(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in expected(rows).items()}
    assert {r.doc_id: tuple(r)[1:] for r in common_lines.document_lines(spark, base).collect()} == want
