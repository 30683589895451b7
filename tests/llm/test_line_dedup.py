"""Removal of repeated lines against a plain version of the rule."""

import random
from collections import defaultdict

import pytest

from riskharbor.llm import line_dedup

SCHEMA = "doc_id long, text string, line string, document int, top int"  # names that the operator uses itself
WHITE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share lines, some only up to case and white space at the ends."""
    rng = random.Random(8)
    common = [f"This line number {i} stands in many texts É" for i in range(12)] + ["short one", "ÀÉÎÕÜàéîõü", "", "exactly twenty chars", "é" * 19]
    rows = []
    for i in range(80):
        lines = [rng.choice(common) for _ in range(rng.randrange(1, 9))] + [f"A line of text {i} and of no other"]
        rng.shuffle(lines)
        rows.append("\n".join(rng.choice([x, x.upper() if x.isascii() else x, f" \t{x}\r"]) for x in lines))
    return rows + [None, "", "\n\n", common[0], "\n".join([common[1]] * 3), "\n".join(f"{common[2]} {i}" for i in range(20_000))]


def expected(texts, needed):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(WHITE))
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, k: len(k) >= 20 and len(holders[k]) >= needed and i != max(holders[k])
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(i, key(line))]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("needed, batches", [(3, 7), (2, 2)])
def test_lines_of_many_documents_stay_in_the_last_one(spark, texts, needed, batches):
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(11)
    rows = line_dedup.drop_repeated_lines(table, needed=needed, batches=batches).collect()
    assert {r.document.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected(texts, needed)
    assert len(rows) == len(texts)


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "A made-up line that is long enough"
    table = spark.createDataFrame([(None, line, "x", 1, 2), (5, line, "y", 1, 2), (5, line, "y", 1, 2)], SCHEMA)
    rows = line_dedup.without_repeated_lines(table)
    assert rows.columns == table.columns
    assert sorted((r.doc_id or 0, r.text, r.line) for r in rows.collect()) == [(0, "", "x"), (5, line, "y"), (5, line, "y")]
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_settled_lines_are_recorded_once(spark):
    """A run leaves out lines that earlier runs settle, unless a larger id holds them."""
    batch = lambda *ids: spark.createDataFrame([(i, b"line") for i in ids], "doc_id long, line binary")
    runs = line_dedup.LineRuns(needed=3)
    recorded = lambda: [run and [(r.documents, r.top) for r in run.collect()] for run in runs.levels]
    runs.add(batch(7, 8, 9))
    runs.add(batch(1, 2))
    assert recorded() == [None, [(3, 9)]]
    runs.add(batch(12))
    assert recorded() == [[(1, 12)], [(3, 9)]] and [r.top for r in runs.repeated().collect()] == [12]
    runs.add(batch(13))
    assert recorded() == [None, None, [(5, 13)]]
