"""Each operator against a plain version of the same rule, with odd rows among the input."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskharbor.llm import exact_dedup, language_id, mixing, near_dedup, packing, perplexity, preferences, top_k, url_filter

WORDS = ["river", "stone", "cloud", "market", "letter", "green", "window", "paper", "salt", "north", "quiet", "engine"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# "keep", "size" and "text_key" clash with names that the operators use
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep int, size int, text_key string"


def prose(rng, n):
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies with more and more changed words, exact copies, empty, null and very long ones."""
    rng = random.Random(3)
    base = prose(rng, 120)
    rows = [" ".join(base)] * 3
    for changes in range(1, 9):
        for _ in range(4):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append(" ".join(words))
    rows += [" ".join(prose(rng, rng.choice([1, 3, 5, 60]))) for _ in range(20)]
    return rows + [None, "", " \n", "One Two", "one two", " ".join(prose(rng, 30_000)), "é" * 20_000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, [None, "a", "b", "c"][i % 4], 1, 1, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)  # one row is repeated


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return set(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else {tuple(words)} - {()}


def test_exact_copies(documents, nothing, texts):
    rows = exact_dedup.find_copies(documents).collect()
    groups = defaultdict(list)
    for i, text in [*enumerate(texts), (5, texts[5])]:
        groups[text or ""].append(i)
    assert len(rows) == len(texts) + 1 and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        same = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size) == (max(same), len(same))
    assert sorted(r.doc_id for r in exact_dedup.without_copies(documents).collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.without_copies(nothing).columns == documents.columns and exact_dedup.find_copies(nothing).count() == 0


def test_digest_that_stands_for_two_chunks_is_replaced(documents):
    weak_at_first = lambda chunk, salt: F.lit("same") if salt == 0 else exact_dedup.chunk_digest(chunk, salt)
    assert exact_dedup.verified_salt(documents, weak_at_first) == 1


def test_near_copies(documents, nothing, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_dedup.find_near_copies(documents).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    kept = near_dedup.without_near_copies(exact_dedup.without_copies(documents)).count()
    assert 0 < kept <= len(set(root)) and near_dedup.find_near_copies(nothing).count() == 0


def test_pairs_at_the_smallest_similarity_share_a_band():
    rng = np.random.default_rng(6)
    missed = 0
    for _ in range(20):
        values = rng.integers(0, 2**63, (200, 100), dtype=np.uint64)
        # 80 of 100 values in common
        keys = [near_dedup.band_keys(near_dedup.min_max_signatures(list(part)), 80) for part in (values[:, :90], values[:, 10:])]
        missed += int((~(keys[0] == keys[1]).any(axis=1)).sum())
    assert missed <= 2


def test_pipeline_drops_near_copies_from_four_fifths(spark):
    words = [f"word{i}" for i in range(50)]
    changed = [*words[:25], "other", *words[26:]]  # 41 of 51 shingles in common
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()] == [1]


def test_large_group_is_compared_in_blocks(documents, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in near_dedup.find_near_copies(documents).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    assert {(r.doc_id, r.component_id) for r in near_dedup.find_near_copies(documents).collect()} == whole


def test_source_mix(documents, nothing):
    weights = mixing.cycled_weights(documents, (3, 1, 2))
    assert [r.weight for r in weights.orderBy(F.asc_nulls_last("source")).collect()] == [3, 1, 2, 3]
    rows = mixing.draw(documents, weights, 1.5).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 2 * r["size"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, size in sizes.items():
        largest = max(r["size"] for r in rows if r.source == source)
        assert targets[source] <= 2 * size and abs(taken[source] - targets[source]) <= largest
    assert sorted(rows, key=str) == sorted(mixing.draw(documents.repartition(5), weights, 1.5).collect(), key=str)
    assert mixing.draw(nothing, mixing.cycled_weights(nothing, (3, 1, 2)), 1.5).count() == 0
    assert mixing.mixed(documents, weights, 1.5).columns == documents.columns


def test_packing(documents, nothing, texts):
    rows = packing.pack_documents(documents, packing.tokenizer_path()).collect()
    tokenizer = packing.WordEncoder(packing.tokenizer_path()).tokenizer
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted({(r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i})
        cut = [ids[a : a + 4096] for a in range(0, len(ids), 4096)]
        assert pieces == [(4096 * k, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cut)]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) <= 1.1 * sum(ends.values()) / 4096 + 1
    assert packing.pack_documents(nothing, packing.tokenizer_path()).count() == 0
    sequences = packing.token_sequences(documents, packing.tokenizer_path()).collect()
    assert sorted(len(s.ids) for s in sequences) == sorted(ends.values())


def test_token_ids_in_several_scripts():
    """Random made-up words of letters that change their length in lower case, marks and digits."""
    rng = random.Random(11)
    letters = ["İ", "I", "ı", "ß", "ẞ", "é", "E\u0301", "Σ", "ς", "Ж", "й", "अ", "ि", "中", "ﬁ", "a", "B", "ǅ"]
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 6))) + rng.choice(["", ",", ".", "!?", "'s", "7", "…"]) for _ in range(3000)]
    texts = ["BELEDİYESİ, ve İ."] + [" ".join(words[i : i + 5]) for i in range(0, len(words), 5)]
    encoder = packing.WordEncoder(packing.tokenizer_path())
    for text, ids in zip(texts, encoder.encode(packing.text_array(packing.pa.array(texts)))):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_plan_places_every_piece_once():
    rng = random.Random(5)
    counts = Counter(rng.randint(1, 100) for _ in range(5000))
    placed, filled = Counter(), Counter()
    runs = packing.plan_sequences(counts, 100).tolist()
    for k, (length, first, sequence, each, _) in enumerate(runs):
        last = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else counts[length]
        for nth in range(last - first):
            placed[length] += 1
            filled[sequence + nth // each] += length
    assert placed == counts and max(filled.values()) <= 100
    assert len(filled) <= 1.02 * sum(n * c for n, c in counts.items()) / 100


def test_language(spark, data_root):
    rows = language_id.document_languages(spark, os.path.join(data_root, "sf0.01"))
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = rows.join(known, "doc_id").filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_language_of_odd_rows(documents, nothing):
    empty = language_id.fit(nothing)
    assert {r.lang_pred for r in language_id.identify(documents, empty, ["doc_id"]).collect()} == {"und"}
    model = language_id.LanguageModel({"xx": "river stone cloud", "yy": "agua piedra nube"})
    assert model.predict(["stone river", "", "12 34 !", "nube piedra"])[0] == ["xx", "und", "und", "yy"]
    assert language_id.identify(nothing, model, nothing.columns).count() == 0


def test_missing_languages_are_filled(spark):
    texts = [("river stone cloud", "xx"), ("agua piedra nube", "yy"), ("stone river", None), ("nube piedra", None), ("12 34 !", None), (None, "xx"), ("river", "yy")]
    table = spark.createDataFrame([(i, *t, 0.5, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double, `my col` int, `a-b` int")
    rows = language_id.with_language(table, table)
    assert rows.columns == table.columns
    assert {r.doc_id: r.lang for r in rows.collect()} == {0: "xx", 1: "yy", 2: "xx", 3: "yy", 6: "yy"}
    unlabelled = language_id.with_language(table, table.limit(0)).collect()
    assert {r.doc_id: r.lang for r in unlabelled} == {0: "xx", 1: "yy", 2: None, 3: None, 6: "yy"}


@pytest.mark.parametrize("order", [2, 3])
def test_document_scores(documents, nothing, texts, order):
    words = [WORD.findall(t or "") for t in [*texts, texts[5]]]
    grams = lambda x: Counter(tuple(x[k : k + n]) for n in range(1, order + 1) for k in range(len(x) - n + 1))
    everywhere = sum(map(grams, words), Counter())
    total_words = sum(map(len, words))
    want = defaultdict(float)
    for i, x in enumerate(words):
        own, total = grams(x), 0.0
        elsewhere = lambda gram: everywhere[gram] - own[gram]
        for k in range(len(x)):
            longest = min(k + 1, order)
            n = next((n for n in range(longest, 1, -1) if elsewhere(tuple(x[k - n + 1 : k + 1]))), 1)
            gram = tuple(x[k - n + 1 : k + 1])
            share = elsewhere(gram) / elsewhere(gram[:-1]) if n > 1 else (elsewhere(gram) or 0.5) / (total_words - len(x))
            total += np.log(share) + (longest - n) * np.log(0.4)
        want[5 if i == len(texts) else i] = total
    rows = perplexity.score_documents(documents, order).collect()
    assert len(rows) == len(words) and all(r.log_score == pytest.approx(want[r.doc_id]) for r in rows)
    assert perplexity.score_documents(nothing, order).count() == 0


def test_scrambled_text_of_common_pairs_scores_low(spark):
    texts = ["green river bank"] * 5 + ["old river boat"] * 5 + ["green river boat"]
    rows = perplexity.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    scores = {r.doc_id: r.log_score for r in rows}
    assert scores[10] < min(scores[0], scores[5])


def test_highest_scores(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.normal(size=6) / 3).tolist()) for i in range(60)]
    vectors += [(i, vectors[0][1]) for i in range(60, 90)]  # ties
    odd = [(100, None), (120, [1.0, None]), (140, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = top_k.highest_scores(table, F.col("vec_id") % 20 == 0, 5).collect()
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in vectors}
    want = []
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert top_k.highest_scores(table.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0
    few = top_k.highest_scores(table.filter("vec_id < 3"), F.col("vec_id") == 0, 5).collect()
    assert [r.rank for r in few] == [1, 2]


def test_few_rows_are_scored_where_lengths_differ(spark):
    """Every row that reaches a cutoff is scored, and few others are; scores beyond 2**53 stay exact."""
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(4000, 32)) * 64 * (1 + rng.pareto(1, size=(4000, 1))))
    scores = vectors[:40] @ vectors.T
    limit = np.sort(scores, axis=1)[:, [-20]]
    near = top_k.within_reach(vectors[:40], vectors, limit)
    assert set(np.nonzero(scores >= limit)[1]) <= set(near.tolist()) and len(near) < 1000

    large = [(i, (v * 2.0**10).tolist()) for i, v in enumerate(vectors[:400])]
    table = spark.createDataFrame(large, "vec_id long, embedding array<double>")
    got = top_k.highest_scores(table, F.col("vec_id") < 3, 4, scale=1).collect()
    whole = [[int(x) for x in v] for _, v in large]
    want = []
    for q in range(3):
        found = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(found[:4])]
    assert sorted(map(tuple, got)) == want


def test_url_rules(spark):
    urls = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1?x=/en/": ("example.net", "/de/1", "net/", "block"),
        "https://myexample.com/de/1": ("myexample.com", "/de/1", None, None),
        "https://b.org/fr/#a": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, None),
        "plain": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = spark.createDataFrame([(i, u, 1, "x") for i, u in enumerate(urls)], "page_id long, url string, score int, host string")
    rows = {r.page_id: r for r in url_filter.judge(table).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict or (verdict is None and rows[i].verdict in ("allow", "block"))
    assert url_filter.judge(table.limit(0)).count() == 0


def test_preferences(spark):
    # made-up conversations
    turns = "array<struct<role:string,text:string>>"
    hello, good, bad = ("user", "Hello <|x"), ("assistant", "Good day"), ("assistant", "What")
    table = spark.createDataFrame(
        [(1, [hello, good], [hello, bad]), (2, [hello], [hello]), (3, None, [bad])], f"id int, chosen {turns}, rejected {turns}"
    )
    one, two, three = preferences.format_preferences(table).orderBy("id").collect()
    assert one.prompt == "<|user|>\nHello < |x<|end|>\n" and one.shared_turns == 1
    assert [tuple(s) for s in one.chosen_completion] == [("<|assistant|>\n", False), ("Good day<|end|>\n", True)]
    assert two.chosen_completion == two.rejected_completion == [] and three.prompt == ""
    said = spark.createDataFrame([(1, 2, "b", None), (1, 1, "a", "x"), (1, 1, "a", "x")], "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in preferences.conversations(said).first().turns] == [("a", "x"), ("b", "")]
