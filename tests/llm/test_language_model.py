"""The backoff automaton against smoothed counts worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from liftoff.llm import language_model

ASCII_LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER)), None]


def _expected(rows, order, weight):
    counts = Counter()
    for _, text, learn, *_ in rows:
        tokens = _tokens(text)
        if learn:
            counts.update(tuple(tokens[i:i + k]) for k in range(1, order + 1) for i in range(len(tokens) - k + 1))
    single = [n for ngram, n in counts.items() if len(ngram) == 1]
    total, distinct = sum(single), len(single)

    def chance(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total + distinct + 1)
        return (counts[ngram] + weight * chance(ngram[1:])) / (counts[ngram[:-1]] + weight)

    out = []
    for doc_id, text, learn, *_ in rows:
        tokens = _tokens(text)
        out.append((doc_id, learn, len(tokens), sum(counts[t,] > 0 for t in tokens), total,
                    round(sum(math.log10(chance((t,))) for t in tokens), 6),
                    round(sum(math.log10(chance(tuple(tokens[max(0, i + 1 - order):i + 1]))) for i in range(len(tokens))), 6)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = [*"abcdefgh", "É", "x y", " ", "A", "B"]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(60)]
    texts += [None, "", " \n\t ", "\n a  B\x0b", "a b c", "a b c", " ".join(pick.choices(words, k=40_000))]
    rows = [(i, text, i % 3 > 0, "x", 7) for i, text in enumerate(texts)]
    return [*rows, rows[5], (None, "a b", None, "x", 7)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_smoothed_counts(spark, rows, order, monkeypatch):
    for name, size in (("BLOCK_BYTES", 2000), ("HASHED_BYTES", 300), ("RANGE_NGRAMS", 5000)):
        monkeypatch.setattr(language_model, name, size)  # several blocks and hash ranges
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, block string, totals int").repartition(3)
    got = [(*r[:5], round(r[5], 6), round(r[6], 6)) for r in language_model.score_texts(docs, order, weight=3.0).collect()]
    assert sorted(got, key=str) == _expected(rows, order, 3.0)


def test_the_chances_of_all_next_words_add_up_to_one(spark):
    learnt = ["a b a c a b", "b a"]  # 2 ends, 4 a, 3 b, 1 c
    asked = ["a", "a a", "a b", "a c", "a unseen"]
    rows = [(i, text, i < len(learnt)) for i, text in enumerate(learnt + asked)]
    got = {r.doc_id: 10 ** r.score for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), order=2, weight=2.0).collect()}
    first, end = 5 / 15, 3 / 15  # of a word a and of an end, without what stands before
    # What follows the word: its own chance times that of the end after it, which is divided out.
    ends = [1, (1 + 2 * end) / 6, (1 + 2 * end) / 5, 2 * end / 3, end]
    assert sum(got[len(learnt) + i] / first / chance for i, chance in enumerate(ends)) == pytest.approx(1.0)


def test_without_training_texts_every_token_is_unknown(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    row = language_model.score_texts(docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_numbers_take_no_more_bytes_than_they_need():
    for most, width in ((0, 1), (255, 1), (256, 2), (70_000, 3), (1 << 40, 6)):
        numbers = np.array([most, 0, most // 3])
        data = language_model._packed(numbers)
        assert len(data) == 1 + 3 * width and language_model._unpacked(data).tolist() == numbers.tolist()
    assert language_model._unpacked(language_model._packed(np.array([], np.int64))).tolist() == []
