"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest

from riskharbor.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    """Made-up words over few letters, so that many are near each other, and chains of ever rarer variants."""
    rng = random.Random(4)
    counts = Counter("".join(rng.choice("abcé") for _ in range(rng.choice([7, 8, 9]))) for _ in range(700))
    counts = {w: rng.choice([1, 2, 3, 40]) for w in counts}
    return counts | {"zzzzzzz": 400, "zzzzzzzy": 40, "zzzzzzyy": 4, "yyyyyyy": 400, "zzzzzzzx": 40, "abc": 90, "q" * 3000: 2, "q" * 3001: 30}


@pytest.mark.parametrize("sampled", [512, 4])
def test_forms_of_words(spark, monkeypatch, words, sampled):
    """With more sampled words there are more boxes; results stay the same."""
    monkeypatch.setattr(spelling, "SAMPLED", sampled)
    table = spark.createDataFrame([(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)], "word string, n int")
    counts = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert {tuple(r) for r in spelling.spelling_forms(table).collect()} == want
    assert root("zzzzzzyy") == "zzzzzzz" and spelling.spelling_forms(table.limit(0)).count() == 0


def test_tree_reaches_every_word_within_an_edit():
    rng = np.random.default_rng(1)
    codes = rng.integers(97, 103, (400, 8)).astype(np.uint32)
    points = spelling.letter_counts(codes)
    tree = spelling.LetterTree(points, 4)
    assert sorted(np.concatenate(tree.members)) == list(range(400))
    leaf_of = {m: i for i, members in enumerate(tree.members) for m in members}
    reached = set(zip(*(x.tolist() for x in tree.reach(points, 1, 1))))
    for a in range(400):
        for b in np.flatnonzero(np.abs(points - points[a]).sum(axis=1) <= 2):
            assert (a, leaf_of[b]) in reached
    assert len(reached) < 0.7 * 400 * len(tree.members)


def test_words_of_documents(spark):
    table = spark.createDataFrame([(1, "Été-Haus ÀB x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.document_words(table).collect()] == ["Été", "haus", "Àb", "x", "y"]
