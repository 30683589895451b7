"""Stupid-backoff language model scores of documents, each judged by all others.

A word scores its share among the words that follow the same context in the
other documents; if none has it after that context, a shorter context counts,
at a discount.  A document's own words are taken from the counts first, so
text found nowhere else scores low.

Counting and scoring are two joins by hash.  Blocks of documents send the
counts of their distinct n-grams to the n-grams' partitions.  There the counts
of all blocks are summed, and each block gets back what other blocks add to its
own, in the order in which it sent its n-grams.  A frequent n-gram is one
number for each block, not a row for each use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored_in_buckets, text_key
from riskharbor.llm.words import mix, split_words, text_array, word_hashes
from riskharbor.session import ship_package

#: Longest n-gram, and the discount for each word by which a context is cut.
ORDER, DISCOUNT = 3, 0.4
#: Bytes of text in a block of documents, and n-grams in a partition of the counts, roughly.
BLOCK_BYTES, PARTITION_GRAMS = 6_000_000, 1_500_000
#: Bits of an n-gram's hash beyond those that number all n-grams: about one n-gram in 2**20 shares its hash.
SPARE_BITS = 20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as word numbers, with the hash of each distinct word of the block."""
    for batch in batches:
        texts = text_array(batch["text"])
        filled = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
        for first, end in zip(edges[:-1], edges[1:]):
            if first == end:
                continue
            offsets, codes, words = split_words(texts.slice(first, end - first))
            lists = {
                "doc_ids": batch["doc_id"].slice(first, end - first),
                "text_keys": batch["text_key"].slice(first, end - first),
                "sizes": pa.array(np.diff(offsets), pa.int32()),
                "codes": pa.array(codes.astype(np.int32)),
                "words": pa.array(word_hashes(words).view(np.int64)),
            }
            yield pa.RecordBatch.from_pydict({k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in lists.items()})


class Block:
    """N-grams of a stored block, hashed to ``bits``; those of n words are numbered by where they end."""

    def __init__(self, row: dict[str, pa.ListScalar], bits: int):
        self.unused_bits = np.uint64(64 - bits)
        values = lambda name: row[name].values.to_numpy(zero_copy_only=False)
        self.sizes = values("sizes").astype(np.int64)
        self.hashes = values("words").view(np.uint64)[values("codes")]
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.position = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ends of all n-grams within a document, and their hashes."""
        ends = np.flatnonzero(self.position >= n - 1)
        total = np.full(len(ends), n, np.uint64)
        for back in range(n - 1, -1, -1):
            total = mix(total + self.hashes[ends - back])
        return ends, total >> self.unused_bits

    def distinct(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """All distinct n-grams up to ``order`` in the order of their hashes, and their counts."""
        return np.unique(np.concatenate([self.grams(n)[1] for n in range(1, order + 1)]), return_counts=True)


def packed(values: np.ndarray) -> bytes:
    """Integers with their bytes grouped by weight, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _count(partitions: int, order: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (np.arange(1, partitions, dtype=np.float64) * (2.0**bits / partitions)).astype(np.uint64)
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            block = Block({name: row[name][0] for name in ("sizes", "codes", "words")}, bits)
            grams, counts = block.distinct(order)
            cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pydict({
                "partition": pa.array([i for i, _, _ in parts], pa.int32()),
                "block": pa.array([row["block"][0].as_py()] * len(parts), pa.int64()),
                "grams": pa.array([packed(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                "counts": pa.array([packed(counts[a:b]) for _, a, b in parts], pa.binary()),
            })

    return count


def _sum_up(table: pa.Table) -> pa.Table:
    """For each block, what the other blocks add to the counts of its n-grams."""
    grams = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in table["grams"]]
    counts = np.concatenate([unpacked(x.as_py()) for x in table["counts"]]).astype(np.int64)
    _, number = np.unique(np.concatenate(grams), return_inverse=True)
    others = np.bincount(number, counts).astype(np.int64)[number] - counts
    cuts = np.cumsum([len(g) for g in grams])[:-1]
    answers = pa.array([packed(part) for part in np.split(others, cuts)], pa.binary())
    return pa.table({"block": table["block"], "partition": table["partition"], "others": answers})


def _score(total_words: int, order: int, discount: float, bits: int):
    def counts_elsewhere(block: Block, n: int, known: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Uses of the n-gram that ends at each word in all other documents; 0 where none ends."""
        ends, grams = block.grams(n)
        distinct, number = np.unique(grams, return_inverse=True)
        in_block = np.bincount(number, minlength=len(distinct))
        _, pair, in_document = np.unique(
            block.document[ends] * len(distinct) + number, return_inverse=True, return_counts=True
        )
        in_block = in_block + others[np.searchsorted(known, distinct)]
        out = np.zeros(len(block.hashes), np.int64)
        out[ends] = in_block[number] - in_document[pair]
        return out

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: blocks[name][0] for name in ("doc_ids", "text_keys", "sizes", "codes", "words")}
        block = Block(row, bits)
        known, _ = block.distinct(order)
        answered = [unpacked(x.as_py()) for x in answers.sort_by("partition")["others"]]
        others = np.concatenate([*answered, np.zeros(0, np.uint64)]).astype(np.int64)
        used = [counts_elsewhere(block, n, known, others) for n in range(1, order + 1)]
        elsewhere = total_words - block.sizes[block.document]
        # a word that no other document has counts as used less than once
        share = np.where(used[0] > 0, used[0], 0.5) / np.maximum(elsewhere, 1)
        logs = np.log(share) + np.log(discount) * np.minimum(block.position, order - 1)
        for n in range(2, order + 1):
            seen = np.flatnonzero(used[n - 1] > 0)
            of_context = used[n - 2][seen - 1]
            logs[seen] = np.log(used[n - 1][seen] / of_context) + np.log(discount) * (
                np.minimum(block.position[seen], order - 1) - (n - 1)
            )
        total = np.bincount(block.document, logs, len(block.sizes))
        return pa.table({
            "doc_id": row["doc_ids"].values,
            "text_key": row["text_keys"].values,
            "n_words": pa.array(block.sizes),
            "log_score": pa.array(total),
            "word_score": pa.array(total / np.maximum(block.sizes, 1)),
        })

    return score


def score_documents(documents: DataFrame, order: int = ORDER, discount: float = DISCOUNT) -> DataFrame:
    """Log score of every document under the n-gram counts of all others.

    Returns a row for each row of ``documents``: ``doc_id``, ``text_key``,
    ``n_words``, ``log_score`` (summed over its words, which ASCII white space
    divides) and ``word_score`` (its mean).  Null and empty texts score 0.
    Repeated rows count as separate documents; an empty table gives no rows;
    other columns play no part.
    """
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", text_key().alias("text_key"), "text")
    schema = "doc_ids array<long>, text_keys array<long>, sizes array<int>, codes array<int>, words array<long>"
    numbered = rows.mapInArrow(_blocks, schema).withColumn("block", F.monotonically_increasing_id())
    blocks = stored_in_buckets(numbered, "blocks", "block")  # the answers come to the blocks, which stay where they are
    words = blocks.agg(F.sum(F.size("codes").cast("long"))).first()[0] or 0
    partitions = -(-words * order // PARTITION_GRAMS) or 1
    bits = min(64, (words * order).bit_length() + SPARE_BITS)
    counts = blocks.select("block", "sizes", "codes", "words").mapInArrow(
        _count(partitions, order, bits), "partition int, block long, grams binary, counts binary"
    )
    answers = counts.groupBy("partition").applyInArrow(_sum_up, "block long, partition int, others binary")
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score(words, order, discount, bits),
            "doc_id long, text_key long, n_words long, log_score double, word_score double",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language model scores of the ``documents`` table."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")
