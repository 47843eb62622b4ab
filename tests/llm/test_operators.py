"""Training text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tripgrid.llm.contamination import benchmark_passages, without_contaminated
from tripgrid.llm.fingerprints import compare_with_next
from tripgrid.llm.language import languages_by_holdout, learn_languages, predict_languages, without_unknown_language
from tripgrid.llm.mixing import mix_sources, mixed_documents
from tripgrid.llm.quotes import link_quotes
from tripgrid.llm.rendering import render, render_pages
from tripgrid.llm.shards import fill_slots, place_on_shards
from tripgrid.llm.similar import link_blocks, one_of_each_group, similar_documents
from tripgrid.llm.token_files import TokenFileReader, TokenFileWriter, WordEncoder, token_round_trip
from tripgrid.llm.url_lists import judge_captures

DOCS = "doc_id long, text string, lang string, source string, shard string"


def words(count: int, seed: int, vocabulary: str = "abcdefghijklmnopqrstuvwxyz") -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(vocabulary) + rng.choice(vocabulary) for _ in range(count)]


def sample() -> list[tuple]:
    """Copies, near copies, nulls, blanks, a long text, repeated rows and repeated ids."""
    base = words(200, 1)
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:100], "new", *base[100:]]), " ".join(base[:120]), "one two", "One  two", "", None, " \n\t", "é ü", "123 !?", " ".join(words(30_000, 2))]
    texts += [" ".join(x if random.Random(k * 1000 + i).random() > 0.04 else "edit" for i, x in enumerate(base)) for k in range(20)]
    rows = [(k, t, ["en", "de", None][k % 3], ["a", "b", None, "c"][k % 4], "clash") for k, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, texts[0], "en", "a", ""), (3, "another text here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
                links[i] += 1
                links[j] += 1
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return ordered((r[0], len(s), least[g], n) for r, s, g, n in zip(rows, sets, group, links))


def test_similar_documents_equal_all_pairs(docs, empty):
    assert ordered(similar_documents(docs).collect()) == expected_groups(sample())
    assert similar_documents(empty).collect() == []


def test_links_of_a_block_do_not_depend_on_row_order():
    sets = [np.arange(k, 100 + k, dtype=np.uint64).tobytes() for k in range(8)]
    same = {"n": [100] * 8, "copies": [1] * 7 + [3], "block": [0] * 8, "i": [0] * 8, "j": [0] * 8}
    table = pa.table({"class": list(range(8)), "grams": pa.array(sets, pa.binary()), **same})
    links = link_blocks(75)(table)
    assert links == link_blocks(75)(table.take([5, 2, 7, 0, 1, 6, 4, 3]))
    rows = [tuple(r.values()) for r in links.to_pylist()]
    assert len([r for r in rows if r[0] != r[1]]) == 7
    assert [r for r in rows if r[0] == r[1]] == [(k, k, 9 if k < 7 else 7) for k in range(8)]


def test_links_are_counted_across_blocks(spark):
    # 150 texts that differ in one word each, so all are similar, and one copy.
    base = words(200, 3)
    rows = [(k, " ".join([*base, f"end{k}"])) for k in [*range(150), 0]]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("component_id", "n_links").distinct().collect() == [(0, 150)]


def test_one_document_of_each_group_stays(docs, empty):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = {c for d, n, c, _ in expected_groups(sample()) if n and d is not None}
    ids = [r.doc_id for r in kept.where("doc_id is not null").collect()]
    assert groups <= set(ids) and ids.count(0) == 1
    assert {6, 7, 8} <= set(ids)
    # Two unlike texts share the id 3; the row without an id is a copy of row 0.
    assert ids.count(3) == 2 and kept.where("doc_id is null").count() == 0
    assert one_of_each_group(empty).collect() == []


def test_benchmark_passages_equal_scan_of_windows(spark, docs, empty):
    items = [(1, " ".join(words(200, 1)[20:40])), (2, "one two"), (3, None), (4, "?!"), (5, " ".join(words(9, 5))), (2, "Another text")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item))
    want = []
    for doc_id, text, *_ in sample():
        w, found = split(text), set()
        hit = np.zeros(len(w), bool)
        for window, which in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit[k : k + len(window)] = True
                    found |= which
        n = int(hit.sum())
        want.append((doc_id, len(w), n, len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), n > 0 and 20 * n >= len(w)))
    got = benchmark_passages(docs, bench)
    assert ordered(r[:6] for r in got.collect()) == ordered(want)
    clean = [row for row, x in zip(sample(), want) if not x[5]]
    assert ordered(without_contaminated(docs, bench).collect()) == ordered(clean)
    assert benchmark_passages(empty, bench).count() == 0
    assert benchmark_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_a_benchmark_in_parts_gives_the_same_result(spark, docs, monkeypatch):
    items = [(k, " ".join(words(200, 1)[20 + k : 40 + k])) for k in range(9)] + [(9, "one two"), (10, " ".join(words(9, 5)))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole, kept = ordered(benchmark_passages(docs, bench, cut=True).collect()), ordered(without_contaminated(docs, bench).collect())
    monkeypatch.setattr("tripgrid.llm.contamination.PART_BYTES", 400)
    assert ordered(benchmark_passages(docs, bench, cut=True).collect()) == whole
    assert ordered(without_contaminated(docs, bench).collect()) == kept


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Start, one two. End")], "doc_id long, text string")
    bench = spark.createDataFrame([("x", "ONE two")], "item_id string, text string")
    assert benchmark_passages(docs, bench, cut=True).first().rest == "Start, . End"


def test_language_of_held_out_texts(spark, sf001, docs, empty):
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    found = languages_by_holdout(given).join(given.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 100
    odd = {r.doc_id: r for r in languages_by_holdout(docs).collect()}
    assert len(odd) == len({r[0] for r in sample()})
    assert all(odd[k].lang_pred == "und" and odd[k].score == 0 for k in (6, 7, 8, 10))
    assert languages_by_holdout(empty).collect() == []
    assert ordered(without_unknown_language(docs).collect()) == ordered(r for r in sample() if any(map(str.isalpha, r[1] or "")))
    assert without_unknown_language(empty).collect() == []
    assert predict_languages(docs, learn_languages(empty)).where("lang_pred != 'und'").count() == 0


def test_mix_comes_near_targets_and_repeats_itself(spark, sf001, docs, empty):
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mix_sources(given).join(given.select("doc_id", "source"), "doc_id").toPandas()
    by = rows.groupby("source").agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert ((by.taken - by.target).abs() <= 0.03 * by.target).all()
    assert (rows.taken <= 3 * rows["size"]).all() and by.target.sum() == pytest.approx(by["size"].sum())
    assert ordered(mix_sources(docs).collect()) == ordered(mix_sources(docs.repartition(3)).collect())
    assert mix_sources(docs).count() == docs.count() and mix_sources(empty).collect() == []
    mixed, copies = mixed_documents(docs), sum(len(r.shards) for r in mix_sources(docs).collect())
    assert mixed.columns == docs.columns and mixed.count() == copies


def test_targets_stop_at_three_times_the_source(spark):
    rows = [(k, "w " * (10 if s == "c" else 100), s) for k, s in enumerate("abc")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # c may take 30; what is left of 210 goes to a and b by 1 and 2.
    assert {r.doc_id: round(r.target, 6) for r in found} == {0: 60, 1: 120, 2: 30}


def test_shards_are_even_and_stay_when_one_leaves(docs):
    names = [f"s{k}" for k in range(10)]
    before, after = fill_slots(names, 1009), fill_slots(names[:-1], 1009)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 1009
    placed = place_on_shards(docs, shards=names)
    assert placed.columns == docs.columns and placed.count() == docs.count()
    assert placed.where("doc_id = 0").select("shard").distinct().count() == 1


def test_fingerprints_of_edited_texts(docs, empty):
    rows = sorted((-1 if r[0] is None else r[0], r[1] is not None, r[1] or "") for r in sample())
    want = []
    for k, (doc_id, _, text) in enumerate(rows):
        n, after = len(text), rows[(k + 1) % len(rows)][2]
        want.append((None if doc_id == -1 else doc_id, n, hashlib.sha256((text[: n - n // 2] + after[: n // 2]).encode()).hexdigest()))
    got = compare_with_next(docs).collect()
    assert ordered(r[:3] for r in got) == ordered(want)
    assert len({r.fingerprint for r in got if r.doc_id in (0, None)}) == 1
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    assert next(r.near_edited for r in got if r.doc_id == 11) == pytest.approx(0.5, abs=0.02)
    assert compare_with_next(empty).collect() == []


def test_token_files_give_back_all_ids(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, _, text in sorted((-1 if r[0] is None else r[0], r[1] is not None, r[1] or "") for r in sample()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((None if doc_id == -1 else doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert ordered(token_round_trip(docs, path).collect()) == ordered(want)
    assert token_round_trip(empty, path).collect() == []


def test_words_are_encoded_once_whatever_sign_follows(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    encoder, whole, asked = WordEncoder(tokenizer), Tokenizer.from_str(tokenizer), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: asked.extend(words) or encode(words))
    # Made-up texts; some hold the mark between words, special tokens or letters that fold to two signs.
    for text in ("harbour light", "harbour, light. harbour?!", "a\x01 b\x01, \x01", "\u0130, e\u0301. \u00b2: <|endoftext|>. it's,", " \n\t.", ""):
        assert encoder(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert asked.count("harbour") == asked.count("light") == 1 and "harbour," not in asked


def test_reader_opens_only_wanted_frames_and_finds_damage():
    file = io.BytesIO()
    writer = TokenFileWriter(file, frame_bytes=40)
    given = [np.arange(k * 7, dtype="<u4").tobytes() for k in range(6)]
    for k, ids in enumerate(given):
        writer.add(k, ids)
    writer.close()
    reader, opened = TokenFileReader(file), []
    plain = reader.frame
    reader.frame = lambda k: opened.append(k) or plain(k)
    assert {k: bytes(x) for k, x in reader.read([1, 4])} == {1: given[1], 4: given[4]}
    assert len(opened) == 2 < len(reader.frames) - 1
    reader.frames[0] = reader.frames[0]._replace(checksum=0)
    with pytest.raises(ValueError):
        plain(0)


def test_replies_follow_what_they_quote(spark):
    rows = [(1, "Hi all\nfriends"), (2, "> hi   ALL friends\nYes"), (3, ">> Hi all\n>> friends\n> Yes\nNo"), (4, "> lost\nWhat?"), (5, None), (None, "x")]
    found = link_quotes(spark.createDataFrame(rows, "message_id long, text string"))
    assert ordered(found.collect()) == ordered([(1, 1, None, 0, "Hi all\nfriends"), (2, 1, 1, 1, "Yes"), (3, 1, 2, 2, "No"), (4, 4, None, 0, "What?"), (5, 5, None, 0, "")])


def test_long_conversations_keep_their_order(spark):
    # Made-up messages: each quotes the one before it.
    rows = [(k, f"> words {k - 1}\nwords {k}" if k % 40 else f"words {k}") for k in range(120)]
    found = link_quotes(spark.createDataFrame(rows, "message_id long, text string"))
    want = [(k, k - k % 40, k - 1 if k % 40 else None, k % 40, f"words {k}") for k in range(120)]
    assert ordered(found.collect()) == ordered(want)


def test_captures_meet_the_entries_of_their_time(spark):
    captures = [(1, "http://a.b.org/x", "2024-01-05"), (2, "https://B.org.", "2024-02-01"), (3, None, None), (4, "http://c.org", "2024-01-05"), (5, "//u@a.b.org:80", "2024-03-01"), (5, "http://c.org", None), (None, "http://b.org", "2024-01-31"), (None, "http://b.org", "2024-01-31")]
    changes = [("bad", "b.org", "2024-01-01", True), ("bad", "b.org", "2024-02-01", False), ("spam", "a.b.org", "2024-01-05", True), (None, "c.org", "2024-01-01", True)]
    found = judge_captures(spark.createDataFrame(captures, "capture_id long, url string, fetched_at string"), spark.createDataFrame(changes, "list_name string, domain string, changed_at string, listed boolean"))
    assert ordered(found.collect()) == ordered([(1, ["bad", "spam"], "a.b.org"), (2, [], None), (3, [], None), (4, [], None), (5, ["spam"], "a.b.org"), (5, [], None), (None, ["bad"], "b.org"), (None, ["bad"], "b.org")])


@pytest.mark.parametrize("html, text", [
    ("<p>a<p>b <b>c</b>", "a\n\nb c"), ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"), ("<div hidden>x</div><p style='display: none'>y</p>z", "z"),
    ("<table><tr><th>n<th>m<tr><td>long<td>1</table>", "n     m\nlong  1"), ("<pre>\n a\n  b</pre>", " a\n  b"), ("<script>x", ""), ("a &lt; b < c", "a < b < c"), ("", ""),
])
def test_pages_render_as_they_look(html, text):
    assert render(html) == text


def test_null_pages_have_no_text(spark):
    assert render_pages(spark.createDataFrame([(1, None), (1, "<p>x")], "page_id long, html string")).collect() == [(1, None), (1, "x")]
