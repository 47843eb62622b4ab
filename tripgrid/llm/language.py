"""Language of texts: known words first, shorter and shorter character n-grams for the rest.

Each word scores every language by the logarithm of its share of that
language's words. A word that no language has scores by its character n-grams
instead: the longest size of which any language knows one, blanks around the
word included. A text takes the language with the best mean over its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.blocks import BASE, Texts, find_words, hash_spans, mix, text_blocks, texts_of

UNKNOWN = "und"
LETTERS = bytes([*range(0x61, 0x7B), *range(0x80, 0x100)])
NOT_LETTERS = r"[\x00-\x60\x7B-\x7F]+"
LONGEST_GRAM = 5
# Count that stands for a word or n-gram which a language lacks and another has.
ABSENT = 0.1
# Words that count in full towards the certainty of a text's language.
SURE_WORDS = 20


class LanguageModel(NamedTuple):
    """Tables of sorted hashes, each with a row of log shares per language; entry 0 is for words."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]


def _gram_hashes(letters: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` code points, by position."""
    total = np.zeros(max(0, len(letters) - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + letters[k : k + len(total)]
    return mix(total + np.uint64(size))


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)


def _table(hashes: np.ndarray, language: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log shares of ``totals``. What a language lacks costs all the same, so that one with few words gains nothing."""
    known, at = np.unique(hashes, return_inverse=True)
    seen = np.zeros((len(known), len(totals)))
    np.add.at(seen, (at, language), counts)
    return known, np.log(np.maximum(seen / np.maximum(totals, 1), ABSENT / max(totals.max(), 1))).astype(np.float32)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (size 0) and of their n-grams, by hash."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words, counts = batch.column("word").to_pylist(), batch.column("count").to_numpy()
        languages, language = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
        texts = texts_of(pa.array([" ".join(words)]))
        spans = find_words(texts, LETTERS)
        found = [(0, hash_spans(texts.data, spans.starts, spans.ends, LETTERS), np.arange(len(words)))]
        letters = _code_points(words)
        gaps = np.flatnonzero(letters == ord(" "))
        for size in range(1, LONGEST_GRAM + 1):
            hashes, word, inside = _grams(letters, gaps, size)
            found.append((size, hashes[inside], word[inside]))
        for size, hashes, word in found:
            order = np.lexsort((hashes, language[word]))
            h, k = hashes[order], language[word][order]
            if not len(h):
                continue
            starts = np.flatnonzero(np.insert((h[1:] != h[:-1]) | (k[1:] != k[:-1]), 0, True))
            sums = np.add.reduceat(counts[word][order], starts)
            columns = [pa.array(languages[k[starts]], pa.string()), pa.array(np.full(len(starts), size, np.int32)), pa.array(h[starts].view(np.int64)), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "hash", "count"])


def learn_languages(labelled: DataFrame, texts_each: int = 2000, least: int = 2) -> LanguageModel:
    """Fit a model on the columns ``text`` and ``lang``; rows with a null in either are left out.

    About ``texts_each`` different texts of each language are read, chosen by a
    hash of the text. Words are kept that occur ``least`` times; n-grams come
    from all words, so languages whose words hardly repeat are known by them.
    Every language with a word is in the model. No labelled rows give a model
    without languages.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    rows = dict(known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect())
    if not rows:
        return LanguageModel([], [])
    share = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, texts_each / max(n, 1)))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(place < share[F.col("lang")]).distinct()
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), NOT_LETTERS)).alias("word")).where("word != ''")
    grams = words.groupBy("lang", "word").count().mapInArrow(_count_grams, "lang string, size int, hash long, count long")
    found = grams.groupBy("lang", "size", "hash").agg(F.sum("count").alias("count")).toArrow()
    if not found.num_rows:
        return LanguageModel([], [])
    coded = found.column("lang").combine_chunks().dictionary_encode()
    languages, places = np.unique(coded.dictionary.to_numpy(zero_copy_only=False), return_inverse=True)
    language = places[coded.indices.to_numpy()]
    size, hashes, counts = (found.column(k).to_numpy() for k in ("size", "hash", "count"))
    tables = []
    for k in range(LONGEST_GRAM + 1):
        totals = np.bincount(language[size == k], weights=counts[size == k], minlength=len(languages))
        used = (size == k) & ((k > 0) | (counts >= least))
        tables.append(_table(hashes[used].view(np.uint64), language[used], counts[used], totals))
    return LanguageModel([str(x) for x in languages], tables)


def _grams(letters: np.ndarray, gaps: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams by position, the word each starts in, and which lie in one word and the blanks around it."""
    hashes = _gram_hashes(letters, size)
    at = np.arange(len(hashes))
    word = np.minimum(np.searchsorted(gaps, at, side="right") - 1, len(gaps) - 2)
    return hashes, word, (at + size - 1 <= gaps[word + 1]) & ((size > 1) | (letters[at] != ord(" ")))


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes the table has, and their places in it."""
    if not len(table[0]):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(table[0], hashes), len(table[0]) - 1)
    return table[0][at] == hashes, at


def _score_words(model: LanguageModel, hashes: np.ndarray, word_at: Callable[[int], str]) -> np.ndarray:
    """A row of language scores for each different word."""
    scores = np.full((len(hashes), len(model.languages)), np.log(ABSENT) - 15, np.float32)
    has, at = _look_up(model.tables[0], hashes)
    scores[has] = model.tables[0][1][at[has]]
    rest = np.flatnonzero(~has)
    for size in range(LONGEST_GRAM, 0, -1):
        if not len(rest):
            break
        letters = _code_points([word_at(k) for k in rest])
        hashes, word, inside = _grams(letters, np.flatnonzero(letters == ord(" ")), size)
        has, at = _look_up(model.tables[size], hashes)
        has &= inside
        counts = np.bincount(word[has], minlength=len(rest))
        for k in range(len(model.languages)):
            total = np.bincount(word[has], weights=model.tables[size][1][at[has], k], minlength=len(rest))
            scores[rest[counts > 0], k] = (total / np.maximum(counts, 1))[counts > 0]
        rest = rest[counts == 0]
    return scores


def _languages_of(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's language, -1 if it has none, and how certain that is."""
    texts: Texts = texts_of(pc.utf8_lower(pc.fill_null(column, "")))
    spans = find_words(texts, LETTERS)
    if not len(spans.starts) or not model.languages:
        return np.full(len(column), -1), np.zeros(len(column))
    hashes, some, which = np.unique(hash_spans(texts.data, spans.starts, spans.ends, LETTERS), return_index=True, return_inverse=True)
    scores = _score_words(model, hashes, lambda k: texts.data[spans.starts[some[k]] : spans.ends[some[k]]].tobytes().decode())
    counts = np.diff(spans.first)
    sums = np.zeros((len(which) + 1, len(model.languages)))
    np.cumsum(scores[which], axis=0, out=sums[1:])
    means = (sums[spans.first[1:]] - sums[spans.first[:-1]]) / np.maximum(counts, 1)[:, None]
    best = means.argmax(axis=1)
    shares = np.exp((means - means.max(axis=1, keepdims=True)) * np.minimum(counts, SURE_WORDS)[:, None])
    sure = 1 / shares.sum(axis=1)
    plain = np.concatenate([[0], np.cumsum(texts.data[spans.starts] < 0x80)])
    for k in np.flatnonzero(plain[spans.first[1:]] == plain[spans.first[:-1]]):
        # Only characters beyond ASCII start its words: they may all be signs.
        if not any(map(str.isalpha, texts.data[texts.bounds[k] : texts.bounds[k + 1]].tobytes().decode())):
            best[k], sure[k] = -1, 0
    return best, sure


def _predict(held: object) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*held.value.languages, UNKNOWN]
        for batch in text_blocks(batches):
            best, sure = _languages_of(held.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([names[k] for k in best], pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Needs ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``lang_pred`` and ``score``, the chosen language's share of certainty
    (0 to 1). Null texts, texts without a letter, and all texts under a model
    without languages get ``und`` and 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_predict(held), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents kept from learning, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _learn_from_rest(docs: DataFrame) -> LanguageModel:
    return learn_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))


def languages_by_holdout(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the documents and predict all.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``. Rows with a
    null doc_id are predicted but not learned from.
    """
    return predict_languages(docs, _learn_from_rest(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def without_unknown_language(docs: DataFrame) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter.

    All columns stay. Each row is judged by its own text, so repeated or null
    ids do not matter, nor does it whether any document is labelled.
    """
    model = _learn_from_rest(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield batch.filter(pa.array(_languages_of(held.value, batch.column("text"))[0] >= 0))

    return docs.mapInArrow(keep, docs.schema)
