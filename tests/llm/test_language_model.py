"""The language model against a plain longest match, and on a large alphabet."""

import random
import re

from riskharbor.llm.language_id import LanguageModel, fit


def plain_phrases(text, sample):
    tidy = lambda t: re.sub(r"[^a-zéñ]+", " ", t.lower())
    text, sample = tidy(text), tidy(sample)
    count, phrase = 1, ""
    for c in text:
        if phrase + c in sample:
            phrase += c
        else:
            count, phrase = count + 1, c if c in sample else ""
    return count


def test_phrases_equal_a_plain_longest_match():
    rng = random.Random(4)
    words = lambda n, letters: " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))
    samples = {"xx": words(300, "abcdeé"), "yy": words(300, "abñxyz")}
    texts = [words(n, "aAbcéñx-1") for n in (1, 5, 40, 80)] + ["q", "Ab  c"]
    counts, _ = LanguageModel(samples).phrases(texts)
    assert counts.tolist() == [[plain_phrases(t, samples[x]) for x in ("xx", "yy")] for t in texts]


def test_languages_of_one_large_alphabet_are_told_apart():
    """Two made-up languages use the same 2,000 letters in other words."""
    rng = random.Random(5)
    letters = [chr(0x4E00 + i) for i in range(2000)]
    words = {x: ["".join(rng.choices(letters, k=3)) for _ in range(1500)] for x in ("xx", "yy")}
    prose = lambda x, n: "".join(rng.choice(words[x]) for _ in range(n))
    model = LanguageModel({x: prose(x, 6000) for x in words})
    texts = [(x, prose(x, 30)) for x in words for _ in range(50)]
    found, _ = model.predict([t for _, t in texts])
    assert sum(a == x for a, (x, _) in zip(found, texts)) >= 98


def test_copies_teach_once_and_long_texts_teach_whole(spark):
    """Made-up texts: one repeated very often, and a language that has only long ones."""
    rows = [("river stone cloud", "xx")] * 500 + [("green window paper", "xx"), ("agua piedra " * 300 + "nube", "yy"), ("17", "zz"), (None, "xx")]
    model = fit(spark.createDataFrame(rows, "text string, lang string"), characters=1000)
    assert model.languages == ["xx", "yy"]
    counts, _ = model.phrases(["green window paper", "piedra nube"])
    assert counts[0, 0] == 1 and counts[1, 1] == 1
