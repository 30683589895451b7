"""Spelling variants: rare words that differ from a frequent one by one letter.

A word is a point whose coordinates count its letters.  One edit changes these
counts by two at most: a replaced letter takes one away and adds another, an
inserted one only adds.  K-d trees over the points of each word length
therefore leave few words to compare, whose letters are then checked in order.

A small tree, fitted on one word in ``SAMPLED``, deals the words of each length
into boxes.  A word belongs to one box and also visits the boxes that an edit
can lead to.  Each box is searched in a task of its own, with a finer tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored
from riskharbor.session import ship_package

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words are compared from this length, in code points, and number of occurrences.
SHORTEST, OCCURRENCES = 7, 2
#: A variant's form occurs so many times as often.
RATIO = 10
#: One word in so many fits the tree that deals out the words.
SAMPLED = 512
#: Sampled words in a box: a box has about ``SAMPLED * SAMPLED_BOX`` words.
SAMPLED_BOX = 16
#: Words in a leaf of the tree within a box.
LEAF = 8
#: Letters share so many coordinates; edits still change them by two at most.
COORDINATES = 32
#: Words that search a tree at a time.
SEARCHED = 8192


def code_points(words: list[str], length: int) -> np.ndarray:
    """A row of code points for each of several words of the same length."""
    return np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """The point of each word."""
    cells = np.arange(len(codes))[:, None] * COORDINATES + codes % COORDINATES
    counts = np.bincount(cells.ravel(), minlength=len(codes) * COORDINATES)
    return np.minimum(counts, 255).astype(np.int16).reshape(len(codes), COORDINATES)


class LetterTree:
    """K-d tree over letter counts.

    An inner node splits its box on a coordinate: to the left counts up to
    ``cut``, to the right larger ones.  ``low`` and ``high`` bound the
    coordinate in the node's own box.  A leaf's ``cut`` is its number.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        nodes: list[list[int]] = []  # coordinate (-1 in leaves), cut, low, high, left, right
        self.members: list[np.ndarray] = []
        waiting = [(np.arange(len(points)), {}, -1, 0)]
        while waiting:
            rows, bounds, parent, side = waiting.pop()
            if parent >= 0:
                nodes[parent][side] = len(nodes)
            own = points[rows]
            spread = own.var(axis=0) if len(rows) > leaf else np.zeros(1)
            coordinate = int(spread.argmax())
            if spread[coordinate] == 0:  # few words, or all of the same letters
                nodes.append([-1, len(self.members), 0, 0, 0, 0])
                self.members.append(rows)
                continue
            counts = own[:, coordinate]
            cut = min(int(np.median(counts)), int(counts.max()) - 1)
            low, high = bounds.get(coordinate, (0, 255))
            waiting.append((rows[counts <= cut], bounds | {coordinate: (low, cut)}, len(nodes), 4))
            waiting.append((rows[counts > cut], bounds | {coordinate: (cut + 1, high)}, len(nodes), 5))
            nodes.append([coordinate, cut, low, high, 0, 0])
        self.nodes = np.array(nodes, np.int32).T.copy()

    def reach(self, points: np.ndarray, added: int, removed: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``points`` and the leaves whose boxes they reach when ``added`` letters come and ``removed`` go."""
        coordinate, cut, low, high, left, right = self.nodes
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        add, remove = np.full(len(points), added), np.full(len(points), removed)
        rows, leaves = [], []
        while len(row):
            split = coordinate[node]
            ended = split < 0
            rows.append(row[ended])
            leaves.append(cut[node[ended]])
            row, node, add, remove, split = (x[~ended] for x in (row, node, add, remove, split))
            count, at = points[row, split], cut[node]
            # what a step costs beyond what the way to this box has cost on the same coordinate
            fewer = remove - np.maximum(count - at, 0) + np.maximum(count - high[node], 0)
            more = add - np.maximum(at + 1 - count, 0) + np.maximum(low[node] - count, 0)
            down, up = fewer >= 0, more >= 0
            row = np.concatenate((row[down], row[up]))
            add, remove = np.concatenate((add[down], more[up])), np.concatenate((fewer[down], remove[up]))
            node = np.concatenate((left[node[down]], right[node[up]]))
        return np.concatenate(rows), np.concatenate(leaves)

    def own_leaf(self, points: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(points), np.int64)
        rows, leaves = self.reach(points, 0, 0)
        leaf[rows] = leaves
        return leaf


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by one replaced letter or, if their lengths differ by one, one inserted letter."""
    length = shorter.shape[1]
    if length == longer.shape[1]:
        return (shorter != longer).sum(axis=1) == 1
    from_start = np.logical_and.accumulate(shorter == longer[:, :length], axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= length


def search(points: np.ndarray, codes: np.ndarray, tree: LetterTree, visitors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (visitor, word of the tree) that are one edit apart; ``points`` and ``codes`` are the visitors'."""
    replaced = codes.shape[1] == visitors.shape[1]
    sizes = np.array([len(m) for m in tree.members])
    starts, members = np.cumsum(sizes) - sizes, np.concatenate(tree.members)
    found = []
    for first in range(0, len(codes), SEARCHED):
        row, leaf = tree.reach(points[first : first + SEARCHED], 1, int(replaced))
        size = sizes[leaf]
        row = np.repeat(row, size) + first
        within = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        other = members[np.repeat(starts[leaf], size) + within]
        near = one_edit_apart(codes[row], visitors[other])
        found.append((row[near], other[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _box_trees(words: DataFrame) -> dict[int, LetterTree]:
    """A tree for each word length, fitted on one word in ``SAMPLED``."""
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(SAMPLED)) == 0).select("word").toPandas()["word"]
    by_length: dict[int, list[str]] = {}
    for word in sorted(sample):
        by_length.setdefault(len(word), []).append(word)
    return {n: LetterTree(letter_counts(code_points(group, n)), SAMPLED_BOX) for n, group in by_length.items()}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word`` and ``near`` that differ by one letter, in both directions, with ``near_n``.

    ``words`` has distinct ``word`` and ``n``.
    """
    spark = words.sparkSession
    ship_package(spark)
    trees = spark.sparkContext.broadcast(_box_trees(words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                points = letter_counts(code_points(group["word"].tolist(), length))
                for target in (length, length + 1):
                    row, box = np.arange(len(group)), np.zeros(len(group), np.int64)
                    if tree := trees.value.get(target):
                        row, box = tree.reach(points, 1, int(target == length))
                        own = tree.own_leaf(points)[row]
                        # of two boxes of the same length, words of the first visit the second
                        row, box, own = (x[(own <= box) | (target > length)] for x in (row, box, own))
                    member = (own == box if tree else np.ones(len(row), bool)) & (target == length)
                    word, n = group["word"].to_numpy(object)[row], group["n"].to_numpy()[row]
                    yield pd.DataFrame({"word": word, "n": n, "length": target, "box": box, "member": member})

    def compare(box: pd.DataFrame) -> pd.DataFrame:
        length, member = int(box["length"].iloc[0]), box["member"].to_numpy()
        word, n, letters = box["word"].to_numpy(object), box["n"].to_numpy(), box["word"].str.len().to_numpy()
        members = np.flatnonzero(member)
        links = [np.zeros((0, 2), np.int64)]
        if len(members):
            codes = code_points(word[members].tolist(), length)
            tree = LetterTree(letter_counts(codes), LEAF)
            for visitors in (members, *(np.flatnonzero(~member & (letters == k)) for k in (length - 1, length))):
                if len(visitors):
                    theirs = code_points(word[visitors].tolist(), letters[visitors[0]])
                    a, b = search(letter_counts(theirs), theirs, tree, codes)
                    pairs = np.stack((visitors[a], members[b]), axis=1)
                    links.append(pairs[pairs[:, 0] < pairs[:, 1]] if visitors is members else pairs)
        one, other = np.concatenate(links).T
        one, other = np.concatenate((one, other)), np.concatenate((other, one))
        return pd.DataFrame({"word": word[one], "near": word[other], "near_n": n[other]})

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length int, box long, member boolean")
    return dealt.groupBy("length", "box").applyInPandas(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` from ``form`` to ``form``; returns ``word`` and the last one, ``root``.

    A form is always more frequent than its word, so there are no circles.  Each
    step doubles the distance that is covered.
    """
    current = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if current.join(further, "root", "left_semi").isEmpty():
            return current
        current = stored(current.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in ``text``, with A-Z in lower case."""
    run = F.explode(F.regexp_extract_all(F.col("text"), F.lit(LETTERS), F.lit(0)))
    small = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ascii_only = F.octet_length("run") == F.length("run")  # for which the quick function is right
    return documents.select("doc_id", run.alias("run")).select("doc_id", F.when(ascii_only, F.lower("run")).otherwise(small).alias("word"))


def spelling_forms(words: DataFrame, shortest: int = SHORTEST, occurrences: int = OCCURRENCES, ratio: int = RATIO) -> DataFrame:
    """Group spelling variants under the frequent word that they vary.

    ``words`` has a row for each occurrence of a ``word``.  Words of at least
    ``shortest`` code points and ``occurrences`` take part.  Two are near if
    they differ by one inserted, deleted or replaced code point.  A word's
    ``form`` is its most frequent near word (on ties the smallest), if that
    occurs at least ``ratio`` times as often.

    Returns ``word``, ``form`` or null, ``root`` (the last of the forms that
    follow from the word, itself if it has none), ``n``, ``n_near`` and ``form_n``.
    Null words and other columns play no part; without words there are no rows.
    """
    counted = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    kept = stored(counted.filter(F.col("n") >= occurrences), "words")
    best = near_words(kept).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    table = stored(
        kept.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(table.filter("form is not null"))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
