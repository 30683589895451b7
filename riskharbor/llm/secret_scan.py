"""Secrets in documents: broad search, then a random forest that removes false alarms.

Every long run of key-like characters is a candidate.  The forest, trained on
labelled findings, judges it by its length, how its characters follow each
other compared with ordinary words, how much of it dictionary words cover, and
the path and words around it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored
from riskharbor.llm.words import split_words, text_array
from riskharbor.session import ship_package

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}")
#: Characters before and after a candidate in which its neighbouring words are sought.
AROUND = 40
#: Words of the dictionary, and labelled findings that the forest is trained on at most.
DICTIONARY_WORDS, TRAINING_FINDINGS = 5_000, 20_000
TREES, DEPTH = 30, 8
#: Columns over which neighbouring words and paths are spread by hash.
BEFORE_COLUMNS, AFTER_COLUMNS, PATH_COLUMNS = 16, 8, 8

FINDING = "doc_id long, start long, value string, before string, after string, path string"


def dictionary(documents: DataFrame, size: int = DICTIONARY_WORDS) -> list[tuple[str, int]]:
    """The most frequent words of 3 to 12 letters a-z in all documents, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, words = split_words(text_array(batch["text"]))
            plain = pc.match_substring_regex(words, "^[A-Za-z]{3,12}$").to_numpy(zero_copy_only=False)
            counts = np.bincount(codes, minlength=len(words))[plain]
            yield pa.RecordBatch.from_arrays([pc.ascii_lower(words.filter(pa.array(plain))).cast(pa.string()), pa.array(counts)], names=["word", "uses"])

    counted = documents.select("text").mapInArrow(count, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    top = counted.orderBy(F.desc("uses"), "word").limit(size)
    return [(row["word"], row["uses"]) for row in top.collect()]


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """All candidates in whole texts, with the words around them and the document's ``path``."""
    ship_package(documents.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "path"))):
                for found in CANDIDATE.finditer(text or ""):
                    before = text[max(0, found.start() - AROUND) : found.start()]
                    after = text[found.end() : found.end() + AROUND]
                    rows.append((doc_id, found.start(), found[0], before, after, place))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4]
            names = ["doc_id", "start", "value", "before", "after", "path"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return documents.select("doc_id", "text", F.col(path).cast("string").alias("path")).mapInArrow(find, FINDING)


class Features:
    """Numbers that describe a finding; ``words`` is the dictionary with counts."""

    def __init__(self, words: list[tuple[str, int]]):
        self.words = {word for word, _ in words}
        pairs = np.ones((27, 27))  # letters and, as 0, everything else
        for word, uses in words:
            letters = self._letters(word)
            np.add.at(pairs, (letters[:-1], letters[1:]), uses)
        self.surprise = -np.log(pairs / pairs.sum(axis=1, keepdims=True))

    @staticmethod
    def _letters(text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("ascii", "replace"), np.uint8).astype(np.int64) - 96
        return np.where((codes >= 1) & (codes <= 26), codes, 0)

    def coverage(self, value: str) -> float:
        """Part of the characters that dictionary words cover, taking the longest word first from the left."""
        value, at, covered = value.lower(), 0, 0
        while at < len(value):
            length = next((n for n in range(12, 2, -1) if value[at : at + n] in self.words), 0)
            covered += length
            at += length or 1
        return covered / max(1, len(value))

    def __call__(self, value: str | None, before: str | None, after: str | None, path: str | None) -> list[float]:
        value = value or ""
        letters = self._letters(value)
        kinds = [1 if c.isdigit() else 2 if c.isupper() else 3 if c.islower() else 4 for c in value]
        size = max(1, len(value))
        numbers = [
            float(len(value)),
            kinds.count(1) / size,
            kinds.count(2) / size,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            float(self.surprise[letters[:-1], letters[1:]].mean()) if len(value) > 1 else 0.0,
            self.coverage(value),
        ]
        for text, columns, nearest in ((before, BEFORE_COLUMNS, -1), (after, AFTER_COLUMNS, 0), (path, PATH_COLUMNS, 0)):
            near = re.findall(r"\w+", (text or "").lower())
            spread = [0.0] * columns
            if near:
                spread[zlib.crc32(near[nearest].encode()) % columns] = 1.0
            numbers += spread
        return numbers


def _with_features(findings: DataFrame, features: Features) -> DataFrame:
    shared = findings.sparkSession.sparkContext.broadcast(features)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("value", "before", "after", "path")))
            numbers = pa.array([shared.value(*row) for row in rows], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers], names=[*batch.schema.names, "numbers"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in findings.schema)
    described = findings.mapInArrow(describe, f"{schema}, numbers array<double>")
    return described.withColumn("features", array_to_vector("numbers")).drop("numbers")


def scan(documents: DataFrame, labelled: DataFrame, path: str = "source", training_findings: int = TRAINING_FINDINGS) -> DataFrame:
    """Judge every candidate in ``documents`` with a forest trained on ``labelled``.

    ``labelled`` holds findings (``value``, ``before``, ``after``, ``path``)
    with a boolean ``secret``; about ``training_findings`` of them are used,
    chosen by hash.  Returns ``doc_id``, ``start`` (from 0), ``value``,
    ``probability`` and ``secret``, for false alarms too.  If all labelled
    findings are of one kind, so are all candidates; without any, nothing is
    removed.  Null and empty texts have no candidates; repeated rows are
    judged each.
    """
    ship_package(documents.sparkSession)
    features = Features(dictionary(documents))
    known = stored(labelled.filter("secret is not null").select("value", "before", "after", "path", "secret"), "findings")
    number, secrets = known.agg(F.count(F.lit(1)), F.count_if("secret")).first()
    candidates = find_candidates(documents, path)
    if secrets in (0, number):
        constant = 1.0 if secrets == number else 0.0
        judged = candidates.withColumn("probability", F.lit(constant))
    else:
        spread = F.shiftrightunsigned(F.xxhash64("value", "before"), 11) / F.lit(2.0**53)
        sample = known.filter(spread <= min(1.0, training_findings / number)).withColumn("secret", F.col("secret").cast("double"))
        forest = RandomForestClassifier(labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=1, probabilityCol="chances")
        model = forest.fit(_with_features(sample, features))
        judged = model.transform(_with_features(candidates, features))
        judged = judged.withColumn("probability", F.get(vector_to_array("chances"), F.lit(1)))
    return judged.select("doc_id", "start", "value", "probability", (F.col("probability") >= 0.5).alias("secret"))
