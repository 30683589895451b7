"""Language identification by cross-parsing.

Labelled text of each language is kept as a suffix automaton, which knows all
its substrings.  A text is parsed into phrases, each the longest match from
where the last one ended; text of the same language needs few, long phrases.
The language that needs the fewest phrases for a character wins.

Automata are stored as one table of transitions, so many pieces of text are
parsed side by side, one character at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskharbor.llm.words import text_array
from riskharbor.session import ship_package

#: Bounds of the training sample: documents and characters of each language.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 400, 25_000
#: Symbols of the automata: 0 for everything outside letters, 1 before a rare letter, 2 for letters that no sample has,
#: then the most frequent letters.  A rare letter is spelled by its code point in three digits, so large alphabets fit.
SYMBOLS = 64
DIGITS = SYMBOLS - 3
#: Texts are parsed in stretches of so many characters, each begun afresh.
STRETCH = 512
UNDETERMINED = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case form of every letter's code point; 0 for all that is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.int32)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings; -1 where there is none."""
    following, link, longest = [{}], [-1], [0]
    last = 0
    for symbol in symbols.tolist():
        state, current = last, len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = current
            state = link[state]
        if state >= 0:
            target = following[state][symbol]
            if longest[target] != longest[state] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
                target = copy
            link[current] = target
        last = current
    table = np.full((len(following), SYMBOLS), -1, np.int32)
    for state, edges in enumerate(following):
        table[state, list(edges.keys())] = list(edges.values())
    return table


class LanguageModel:
    """Automata of all languages in one table, and the symbol of every letter."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = [_letters()[code_points(samples[x])] for x in self.languages]
        letters, counts = np.unique(np.concatenate([t[t > 0] for t in texts] or [np.zeros(0, np.int32)]), return_counts=True)
        frequent = letters[np.lexsort((letters, -counts))][:DIGITS]
        of_letter = np.full(sys.maxunicode + 1, 2, np.uint8)
        of_letter[0] = 0
        of_letter[letters] = 1
        of_letter[frequent] = np.arange(3, 3 + len(frequent))
        self.symbols = of_letter[_letters()]
        tables = [suffix_automaton(self._coded(samples[x])) for x in self.languages]
        self.roots = np.cumsum([0] + [len(t) for t in tables])[:-1].astype(np.int32)
        # a missing transition is stored as the phrase's end: the root's own transition, negated
        shifted = []
        for table, root in zip(tables, self.roots.tolist()):
            restart = np.where(table[0] >= 0, table[0], 0) + root
            shifted.append(np.where(table >= 0, table + root, -1 - restart))
        self.table = np.concatenate(shifted).astype(np.int32).ravel() if shifted else np.zeros(0, np.int32)

    def _coded(self, text: str) -> np.ndarray:
        """Symbols of a text; each stretch outside letters is a single one."""
        points = code_points(text)
        symbols = self.symbols[points]
        rare = np.flatnonzero(symbols == 1)
        if len(rare):
            letters = _letters()[points[rare]]
            symbols = np.repeat(symbols, np.where(symbols == 1, 4, 1))
            start = rare + 3 * np.arange(len(rare))
            for place, worth in enumerate((DIGITS**2, DIGITS, 1), start=1):
                symbols[start + place] = 3 + letters // worth % DIGITS
        return symbols[(symbols > 0) | (np.concatenate(([1], symbols[:-1])) > 0)]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and its length; 0 for texts without letters."""
        coded = [self._coded(t) for t in texts]
        lengths = np.array([len(c) if c.any() else 0 for c in coded])
        stretches = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(texts)), stretches)
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        if not len(owner) or not self.languages:
            return counts, lengths
        block = np.zeros((len(owner), STRETCH), np.uint8)
        at = np.cumsum(stretches) - stretches
        for i, c in enumerate(coded):
            if lengths[i]:
                block[at[i] : at[i] + stretches[i]].ravel()[: len(c)] = c
        size = np.minimum(lengths[owner] - (np.arange(len(owner)) - at[owner]) * STRETCH, STRETCH)
        order = np.argsort(-size, kind="stable")  # those that are still running come first
        block, size, owner = np.ascontiguousarray(block[order].T), size[order], owner[order]
        running = np.searchsorted(-size, -np.arange(STRETCH), side="left")
        for language, root in enumerate(self.roots):
            state, ended = np.full(len(owner), root, np.int32), np.ones(len(owner), np.int32)
            for step in range(STRETCH):
                n = running[step]
                if not n:
                    break
                new = self.table[state[:n] * SYMBOLS + block[step, :n]]
                end = new < 0
                ended[:n] += end
                state[:n] = np.where(end, -1 - new, new)
            counts[:, language] = np.bincount(owner, ended, len(texts))
        return counts, lengths

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.

        The score is by what part of the second-best language's phrases the
        best one needs fewer; 1 with a single language, 0 without a prediction.
        """
        counts, lengths = self.phrases(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        ranked = np.sort(counts, axis=1)
        second = ranked[:, 1] if len(self.languages) > 1 else np.full(len(texts), np.inf)
        score = np.where(lengths > 0, 1 - ranked[:, 0] / np.maximum(second, 1), 0.0)
        best = counts.argmin(axis=1)
        return [self.languages[b] if n else UNDETERMINED for b, n in zip(best, lengths)], score


def fit(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> LanguageModel:
    """Learn from a bounded sample of the rows with ``text`` and ``lang``.

    Of each language about ``documents`` different texts are drawn by hash, and
    whole texts are taken in the order of their hashes until they hold
    ``characters``.  Only texts of up to a 25th of that are drawn; a language
    that has none learns from its shortest.  Texts without letters teach nothing.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("order"), F.length("text").alias("size")
    )
    short = F.when(F.col("size") <= characters // 25, F.col("order"))
    known = rows.groupBy("lang").agg(F.approx_count_distinct(short).alias("texts"), F.min("size").alias("shortest")).collect()
    if not known:  # otherwise a row for each language
        return LanguageModel({})
    of_language = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values for x in pair]), F.col("lang"))
    chance = of_language([(row["lang"], min(1.0, documents / max(row["texts"], 1))) for row in known])
    longest = of_language([(row["lang"], characters // 25 if row["texts"] else row["shortest"]) for row in known])
    spread = F.shiftrightunsigned("order", 11) / F.lit(2.0**53)
    drawn = rows.filter((F.col("size") <= longest) & (spread <= chance)).select("lang", "order", "text").distinct()
    samples: dict[str, str] = {}
    for row in drawn.orderBy("lang", "order").toLocalIterator():
        so_far = samples.get(row["lang"], "")
        if len(so_far) < characters:
            samples[row["lang"]] = so_far + "\n" + row["text"]
    return LanguageModel(samples)


def _identified(documents: DataFrame, model: LanguageModel, passed: list[str]) -> DataFrame:
    """The struct ``row`` with the columns ``passed``, ``lang_pred`` and ``score``."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                language, score = shared.value.predict(text_array(part["text"]).to_pylist())
                columns = [part["row"], pa.array(language, pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "lang_pred", "score"])

    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in passed]).alias("row"), F.col("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predict, schema)


def identify(documents: DataFrame, model: LanguageModel, passed: list[str]) -> DataFrame:
    """Columns ``passed`` of every row, with ``lang_pred`` and ``score``.

    Whole texts are parsed.  Texts that are null or have no letter are ``und``
    with score 0, and so is everything if the model knows no language.
    """
    return _identified(documents, model, passed).select("row.*", "lang_pred", "score")


def with_language(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose text has letters, a missing ``lang`` filled with the language found.

    ``labelled`` teaches the languages; if it teaches none, a missing ``lang``
    stays missing.  Every text with letters counts as the nearest language of
    those taught, so one in a language that ``labelled`` lacks stays.  All other
    columns, whatever their names, pass unchanged.  An empty table gives no rows.
    """
    model = fit(labelled)
    rows = _identified(documents.filter(F.col("text").rlike(r"\p{L}")), model, documents.columns)
    found = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return rows.select(
        *[F.coalesce(F.col("row.lang"), found).alias("lang") if c == "lang" else F.col("row")[c].alias(c) for c in documents.columns]
    )


#: One document in so many is held out.
FOLDS = 5


def held_out() -> F.Column:
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS)) == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table, learned from four fifths of it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(documents.filter(~held_out()))
    return identify(documents, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
