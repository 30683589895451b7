"""Packing tokenised documents into training sequences of a fixed length.

How many pieces there are of each length says all about which of them fit
together, and that table has no more rows than a sequence has tokens.  So the
whole corpus is packed at once from these counts, whatever its size:

* pieces above a third of a sequence pair at most twice in one; each, longest
  first, takes the longest partner that still fits;
* smaller pieces, longest first, go where they leave the smallest gap.

The plan names runs of pieces ("pieces 100 to 899 of length 512, two to a
sequence, from sequence 7,000 on").  Each piece then finds its place from its
number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored, text_key
from riskharbor.llm.words import split_words, text_array
from riskharbor.session import ship_package

CAPACITY = 4096
END_ID = 1
#: Words whose ids a task remembers, and documents that it encodes at a time.
REMEMBERED, AT_ONCE = 500_000, 1000


class WordEncoder:
    """Token ids of texts, made word by word.

    The tokenizer never joins characters across white space, nor letters with
    the marks after them, so the ids of a text are those of its words and of
    their closing marks one after the other.  Each distinct part is encoded
    once.  Words of letters alone are encoded many at a time: the last token
    of each is known by its ending.
    """

    MARKS, ENDING = ".,;:!?", "</w>"

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[number for token, number in vocabulary.items() if token.endswith(self.ENDING)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = {"": 0}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, parts: list[str]) -> None:
        def plain(part: str) -> bool:
            return part.isalpha() and part.lower().isalpha()

        letters = [p for p in parts if plain(p)]
        others = [p for p in parts if not plain(p)]
        together = [" ".join(letters[i : i + 200]) for i in range(0, len(letters), 200)]
        encoded = self.tokenizer.encode_batch_fast(together, add_special_tokens=False)
        ids = np.array([i for e in encoded for i in e.ids], np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(letters):
            raise ValueError("the tokenizer does not end every word of letters with one closing token")
        alone = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        ends = np.concatenate((ends, len(ids) + np.cumsum([len(a) for a in alone], dtype=np.int64)))
        self.known.update(zip(letters + others, range(len(self.known), len(self.known) + len(parts))))
        self.ends = np.concatenate((self.ends, len(self.ids) + ends))
        self.ids = np.concatenate((self.ids, ids, np.array([i for a in alone for i in a], np.uint32)))

    def _divided(self, word: str) -> tuple[str, str]:
        """The word and its closing marks, in lower case where that is beyond doubt.

        Some letters end in a combining mark when they are made small, as İ
        does; the tokenizer joins that to the marks after it."""
        word = word.lower() if word.isascii() else word
        stem = word.rstrip(self.MARKS)
        return (stem, word[len(stem) :]) if stem and stem[-1].lower()[-1].isalpha() else (word, "")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        offsets, codes, words = split_words(texts)
        parts = [part for word in words.to_pylist() for part in self._divided(word)]
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [p for p in dict.fromkeys(parts) if p not in self.known]
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts)).reshape(-1, 2)[codes].ravel()
        lengths = np.diff(self.ends, prepend=0)[numbers]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.ends[numbers] - ends[1:], lengths) + np.arange(ends[-1])]
        return [ids[a:b] for a, b in zip(ends[2 * offsets[:-1]], ends[2 * offsets[1:]])]


def _cut(tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for batch in (whole.slice(i, AT_ONCE) for whole in batches for i in range(0, whole.num_rows, AT_ONCE)):
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode(text_array(batch["text"]))):
                ids = np.append(ids, np.uint32(end_id))
                for start in range(0, len(ids), capacity):
                    rows.append((row, start // capacity, start))
                    pieces.append(ids[start : start + capacity])
            row, piece, start = np.array(rows, np.int64).reshape(-1, 3).T
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(row)),
                "text_key": batch["text_key"].take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start),
                "length": pa.array([len(p) for p in pieces], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in pieces], pa.int64()),
            }
            if keep_ids:
                columns["ids"] = pa.array([p.astype(np.int32) for p in pieces], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def token_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Token ids of every document followed by ``end_id``, cut only where longer than ``capacity``.

    Returns a row for each piece: ``doc_id``, ``text_key``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.  A null
    or empty text is its end id alone.
    """
    ship_package(documents.sparkSession)
    schema = "doc_id long, text_key long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    rows = documents.select("doc_id", text_key().alias("text_key"), "text")
    return rows.mapInArrow(_cut(tokenizer_file, capacity, end_id, keep_ids), schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Returns runs of pieces as rows (length, number of the first piece, first
    sequence, pieces to a sequence, offset there), in the order of length and
    first piece.
    """
    left = [counts.get(length, 0) for length in range(capacity + 1)]
    placed = [0] * (capacity + 1)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, number) that have it
    sizes: list[int] = []
    sequences = 0

    def place(length: int, number: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, placed[length], sequence, each, offset))
        placed[length] += number
        left[length] -= number

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if not gaps.setdefault(gap, []):
                insort(sizes, gap)
            gaps[gap].append((sequence, number))

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            fitting = range(min(length, capacity - length), third, -1)
            partner = next((x for x in fitting if left[x] > (x == length)), 0)
            if partner == length:
                number = left[length] // 2
                place(length, 2 * number, sequences, 2, 0)
            else:
                number = min(left[length], left[partner]) if partner else left[length]
                place(length, number, sequences, 1, 0)
                if partner:
                    place(partner, number, sequences, 1, length)
            leave(capacity - length - partner, sequences, number)
            sequences += number
    for length in range(third, 0, -1):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left[length] // (capacity // length))
                leave(capacity, sequences, number)
                sequences += number
                continue
            gap = sizes[at]
            sequence, number = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            each = gap // length
            full = min(number, left[length] // each)
            if full:
                place(length, full * each, sequence, each, capacity - gap)
                leave(gap - each * length, sequence, full)
            if full < number and left[length]:
                last = left[length]
                place(length, last, sequence + full, each, capacity - gap)
                leave(gap - last * length, sequence + full, 1)
                full += 1
            leave(gap, sequence + full, number - full)
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _find_places(runs: np.ndarray):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, number = (batch[x].to_numpy() for x in ("length", "number"))
            _, first, sequence, each, offset = runs[np.searchsorted(keys, (length << 48) + number, side="right") - 1].T
            nth = number - first
            places = [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            names = [x for x in batch.schema.names if x != "number"]
            yield pa.RecordBatch.from_arrays([batch[x] for x in names] + places, names=[*names, "sequence_id", "offset"])

    return find


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of 1 to ``capacity`` tokens.

    Sequences are filled without gaps from offset 0.  ``pieces`` has the
    columns of ``token_pieces``; no rows give no rows.
    """
    lengths = pieces.groupBy("length").count()
    runs = plan_sequences({row["length"]: row["count"] for row in lengths.collect()}, capacity)  # a row for each length at most
    # pieces of one length are numbered in groups of about the square root of their count
    identity = ["doc_id", "text_key", "piece"]
    group = F.pmod(F.xxhash64(*identity), F.ceil(F.sqrt("count")))
    grouped = pieces.join(F.broadcast(lengths), "length").withColumn("group", group).drop("count")
    in_order = Window.partitionBy("length").orderBy("group")
    firsts = grouped.groupBy("length", "group").count()
    firsts = firsts.select("length", "group", (F.sum("count").over(in_order) - F.col("count")).alias("first"))
    nth = F.row_number().over(Window.partitionBy("length", "group").orderBy(*identity)) - 1
    numbered = grouped.withColumn("nth", nth).join(firsts, ["length", "group"])
    numbered = numbered.select(*pieces.columns, (F.col("first") + F.col("nth")).alias("number"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(_find_places(runs), f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place of every piece of ``documents`` in as few sequences as the method finds."""
    return packed(stored(token_pieces(documents, tokenizer_file, capacity, end_id), "pieces"), capacity)


def token_sequences(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and the ``doc_ids`` of their pieces in order."""
    places = packed(stored(token_pieces(documents, tokenizer_file, capacity, end_id, keep_ids=True), "pieces"), capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return places.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )


def tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence and offset of every piece of the ``documents`` table."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(documents, tokenizer_path()).drop("text_key")
