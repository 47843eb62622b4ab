"""Repeated lines against a plain version over made-up documents."""

import string
from collections import defaultdict

from tripgrid.llm.repeated_lines import BLANKS, drop_repeated_lines

LONG = "a line that is long enough to be compared with others"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, min_chars, min_docs):
    key = lambda line: line.strip(BLANKS).translate(FOLD)
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= min_chars:
                holders[k].append(-(2**63) if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -(2**63) if doc_id is None else doc_id
        kept = [line for line in lines if len(holders[key(line)]) < min_docs or own == max(holders[key(line)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def found(docs, **options):
    return sorted(map(tuple, drop_repeated_lines(docs, **options).collect()), key=repr)


def odd_rows():
    rows = [(k, f"own {k}\n {LONG.upper()}\t\n\n{LONG}\r") for k in range(7)]
    rows += [(None, LONG), (None, None), (3, ""), (9, LONG), (9, LONG), (10, "É" * 40), (11, "é" * 40)]
    rows += [(20 + k, f"{'x' * 39}\n {'y' * 40}\n{'z' * 40}{k // 4}") for k in range(8)]
    return rows


def test_only_the_last_document_keeps_a_shared_line(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "en", 5) for r in rows], "doc_id long, text string, line string, last int")
    want = plain(rows, 40, 5)
    assert any(r[2] for r in want)
    assert found(docs) == want
    assert found(docs, batches=1) == want
    assert found(docs, batches=9) == want
    assert found(docs, min_docs=2, min_chars=1) == plain(rows, 1, 2)


def test_no_documents_and_no_repeats(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert found(empty) == []
    assert found(spark.createDataFrame([(1, "a\n")], empty.schema)) == [(1, 2, 0, "a\n")]


def test_runs_leave_no_tables_behind(spark):
    found(spark.createDataFrame(odd_rows(), "doc_id long, text string"))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]
