"""Near-duplicate documents by min-max hashing of word shingles.

Every random permutation of the shingles gives two signature values, the
smallest and the largest hash; each agrees between two sets with the
probability of their Jaccard similarity, so half the hash evaluations fill a
signature.  Bands of several values bring similar sets together:

1. documents with the same shingle set become one class;
2. classes that share a band meet under the smallest class of that band (its
   pivot), which gives at most one row for each class and band, never a row
   for each pair;
3. the full sets of all classes under a pivot are compared exactly, in blocks
   of bounded size, and only a spanning forest of the confirmed links leaves a
   task;
4. connected components of these links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.llm.components import components
from riskharbor.llm.storage import matching_rows, stored, text_key
from riskharbor.llm.words import mix, split_words, text_array, word_hashes
from riskharbor.session import ship_package

SHINGLE_WORDS = 5
PERMUTATIONS = 100
#: Bands and values in each, by the smallest similarity in hundredths that they serve.
#: A pair at that similarity shares no band with a probability of about 6 in 100,000.
BANDS = {85: (44, 8), 80: (60, 7)}
#: Classes in a block; two blocks are compared at a time.
BLOCK = 256
#: Matrix columns that are compared at a time.
COLUMNS = 8192

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_PICKS = {
    percent: np.stack([_random.choice(2 * PERMUTATIONS, values, replace=False) for _ in range(bands)])
    for percent, (bands, values) in BANDS.items()
}
_POSITION = _random.integers(0, 2**63, max(SHINGLE_WORDS, *(v for _, v in BANDS.values())), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as one;
    a text without words has none.
    """
    offsets, codes, words = split_words(texts)
    hashes = word_hashes(pc.ascii_lower(words))[codes]
    rolled = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS if len(rolled) else 0):
        rolled += hashes[i : i + len(rolled)] * _POSITION[i]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[start : end - SHINGLE_WORDS + 1]))
        elif end > start:
            short = (hashes[start:end] * _POSITION[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            sets.append(mix(np.array([short])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def min_max_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, its smallest and largest hash under every permutation."""
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1])).astype(np.int64)
    values = np.concatenate(sets)
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for i in range(PERMUTATIONS):
        permuted = values * _FACTORS[i] + _SHIFTS[i]
        out[:, 2 * i] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * i + 1] = np.maximum.reduceat(permuted, starts)
    return out


def band_keys(signatures: np.ndarray, percent: int) -> np.ndarray:
    """A key for each band; sets that share ``percent`` hundredths of their union almost surely share one."""
    bands = _PICKS[max((p for p in _PICKS if p <= percent), default=min(_PICKS))]
    keys = np.empty((len(signatures), len(bands)), np.uint64)
    for band, picks in enumerate(bands):
        keys[:, band] = mix((signatures[:, picks] * _POSITION[: len(picks)]).sum(axis=1, dtype=np.uint64) + np.uint64(band))
    return keys


def _set_id(shingles: np.ndarray) -> int:
    """64-bit digest of a whole set: an order-dependent sum over its sorted hashes."""
    ranks = mix(np.arange(1, len(shingles) + 1, dtype=np.uint64))
    return int(mix((mix(shingles ^ ranks)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _sign(percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a few documents at a time, so that their hashes stay in the processor's cache
            for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                sets = shingle_sets(text_array(part["text"]))
                full = [s for s in sets if len(s)]
                signatures = min_max_signatures(full) if full else np.zeros((0, 2 * PERMUTATIONS), np.uint64)
                keys = band_keys(signatures, percent).view(np.int64)
                lengths = np.array([keys.shape[1] if len(s) else 0 for s in sets])
                offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        part["text_key"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "bands"],
                )

    return sign


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [s.tobytes() for s in shingle_sets(text_array(batch["text"]))]
        yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(packed, pa.binary())], names=["set_id", "shingles"])


def confirmed_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning forest of the pairs whose intersection has ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1  # a shingle of one set adds to no intersection
    number = np.cumsum(shared) - 1
    rows = np.repeat(np.arange(len(sets)), sizes)[shared[columns]]
    columns = number[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(columns, (first, first + COLUMNS))
        present = np.zeros((len(sets), COLUMNS), np.float32)
        present[rows[a:b], columns[a:b] - first] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, waiting = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            node = reached.pop()
            fresh = np.flatnonzero(linked[node] & waiting)
            waiting[fresh] = False
            links += [(node, int(x)) for x in fresh]
            reached += fresh.tolist()
    return links


def _compare(percent: int):
    def compare(cell: pa.Table) -> pa.Table:
        ids = cell["set_id"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in cell["shingles"]]
        links = np.array(confirmed_links(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return compare


def _links(documents: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between classes, enough to connect every group."""
    full = signed.filter("n_shingles > 0")
    classes = full.groupBy("set_id").agg(F.first("bands").alias("bands"))
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("pivot"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(banded.join(shared, "band").select("pivot", "set_id").distinct(), "members")
    # a pivot with many classes is compared by pairs of blocks
    blocks = members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cells = (
        members.join(blocks, "pivot")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter("blocks = 1 or own <> other")
        .select("pivot", "set_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    examples = full.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("example"))
    examples = examples.join(members.select("set_id").distinct(), "set_id")
    texts = matching_rows(documents.select("doc_id", "text"), examples.select("example.*", "set_id"))
    sets = texts.select("set_id", "document.text").mapInArrow(_pack_sets, "set_id long, shingles binary")
    return cells.join(sets, "set_id").groupBy("pivot", "i", "j").applyInArrow(_compare(percent), "a long, b long")


def find_near_copies(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by similar sets of five-word shingles.

    Two documents are linked when their sets share at least ``percent`` (80 or
    more) hundredths of their union.  Words are divided by ASCII white space
    and compare with A-Z in lower case.  Returns a row for each row of
    ``documents``: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``
    (the smallest id of the group), and ``kept``, true where the two ids are
    equal.  Null and empty texts have no shingles and stay alone.  Null ids
    come before all others, so a group with one has a null ``component_id``
    and keeps that row.  An empty table gives no rows; other columns play no part.
    """
    if percent < min(BANDS):
        raise ValueError(f"there are no bands for similarities below {min(BANDS)} hundredths")
    ship_package(documents.sparkSession)
    signed = stored(
        documents.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(
            _sign(percent), "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>"
        ),
        "signatures",
    )
    roots = components(_links(documents, signed, percent))
    rows = signed.select("doc_id", "text_key", "n_shingles", "set_id")
    rooted = rows.join(roots, rows["set_id"] == roots["node"], "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("root", "set_id").alias("root")
    )
    groups = rooted.filter("root is not null").groupBy("root")
    smallest = groups.agg(F.min(F.struct("doc_id")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # stored, so that the join can split a group with very many documents
    smallest = stored(smallest.drop("n"), "groups")
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def without_near_copies(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one row for each group of near copies, all columns kept.

    Of rows that share the kept id, the one with the smallest text key stays;
    empty texts stay once for each id.  A row that the table repeats as a whole
    stays as often; ``exact_dedup.without_copies`` drops such rows.
    """
    kept = (
        find_near_copies(documents, percent)
        .filter("kept")
        .groupBy("doc_id", "component_id")
        .agg(F.min("text_key").alias("text_key"))
        .select("doc_id", "text_key")
    )
    rows = matching_rows(documents, kept)
    return rows.select("document.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the ``documents`` table."""
    return find_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")
