"""Token alignment against a plain walk over whole texts."""

import os
import random
from collections import Counter
from hashlib import sha256

from tripgrid.llm.alignment import Aligner, align_tokens, common_ends

PARTS = [" ", "  ", "\n", "\n\n", "\t", "a", "the", "Thing", "'s", "!", "1234", "é", "中文", "😀", " ", "▁", "\0", "\x1c", "<s>", "<|endoftext|>", "<0x0A>", "́"]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(rows):
    """Encode each text whole, and grow a group until both sides end at the same byte."""
    a_path, b_path = paths()
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        tool = Aligner(a.read(), b.read())
    docs, holders = [], Counter()
    for doc_id, text in rows:
        groups = []
        a = tool.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tool.b.encode(text) if text else []
        if text and b"".join(tool.b_bytes[k] for k in b) == (" " + text).encode():
            left, right, i, j = 0, 0, 0, 0
            group = ([], [])
            while i < len(a) or j < len(b):
                if left <= right:
                    group[0].append(a[i])
                    left += len(tool.a_bytes[a[i]])
                    i += 1
                else:
                    group[1].append(b[j])
                    right += len(tool.b_bytes[b[j]])
                    j += 1
                if left == right:
                    groups.append(group)
                    group = ([], [])
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        holders.update(set(links))
        docs.append((doc_id, groups, links))
    best = {}
    for (x, _), count in holders.items():
        best[x] = max(count, best.get(x, 0))
    out = []
    for doc_id, groups, links in docs:
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        sums = sum(holders[k] == best[k[0]] for k in links), sum(holders[k] for k in links)
        sizes = sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(links)
        out.append((doc_id, *sizes, *sums, sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(out, key=repr)


def found(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, pairs int")
    return sorted(map(tuple, align_tokens(docs, *paths()).collect()), key=repr)


def test_odd_texts(spark):
    rng = random.Random(5)
    rows = [(k, "".join(rng.choices(PARTS, k=rng.randint(0, 12)))) for k in range(3000)]
    rows += [(None, None), (1, ""), (1, "Repeated row."), (1, "Repeated row."), (2, "b" * 5000), (3, "word " * 5000)]
    assert found(spark, rows) == plain(rows)


def test_rare_pairs_are_counted_apart(spark, monkeypatch):
    monkeypatch.setattr("tripgrid.llm.alignment.FREQUENT_PAIRS", 4)
    rows = [(k, f"the word number {k} of the text") for k in range(40)]
    assert found(spark, rows) == plain(rows)


def test_no_documents(spark):
    assert found(spark, []) == []


def test_groups_end_where_both_sides_end():
    assert [x.tolist() for x in common_ends([2, 3, 5], [3, 5])] == [[2, 3], [1, 2]]


def test_large_groups_are_counted_by_their_ids(spark, monkeypatch):
    monkeypatch.setattr("tripgrid.llm.alignment.LARGE_GROUP", 1)
    rows = [(k, f"Thing 1234 unbelievable {k} 中文 ééé the\nend") for k in range(30)]
    assert found(spark, rows) == plain(rows)
