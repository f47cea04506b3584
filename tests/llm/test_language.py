"""Languages of held-out texts, and texts that have none."""

from __future__ import annotations

import random

from emporium.llm.language import identify_language, language_profiles, ranked_grams

# Made up for the test: syllables that stand for three languages.
SYLLABLES = {"aa": ["tha", "ing", "ou", "er", "sh"], "bb": ["ein", "sch", "ü", "ung", "er"], "cc": ["да", "не", "го", "ст", "ра"]}


def text(generator, lang, words):
    return " ".join("".join(generator.choices(SYLLABLES[lang], k=generator.randrange(1, 4))) for _ in range(words))


def test_held_out_texts(spark):
    generator = random.Random(1)
    rows = [(i, text(generator, lang, generator.choice([8, 50, 3000 if i < 9 else 90])), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    learned = spark.createDataFrame([*rows[:90], (900, "no lang", None), (901, None, "dd")], "doc_id long, text string, lang string")
    odd = [(-1, None, "aa"), (-2, "", "aa"), (-3, "12 + 3!\n_", "aa"), (-4, "½ ² ① Ⅷ", "aa")]
    asked = spark.createDataFrame([(*r, 3) for r in [*rows[90:], *odd]], "doc_id long, text string, lang string, score int")
    profiles = language_profiles(learned)
    got = identify_language(asked, profiles).collect()
    assert len(got) == 94 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang == r.lang_pred for r in got if r.doc_id >= 0) >= 88
    assert {(r.lang_pred, r.score) for r in got if r.doc_id < 0} == {("und", 0.0)}
    assert {r.lang_pred for r in identify_language(asked, profiles.limit(0)).collect()} == {"und"}
    assert identify_language(asked.limit(0), profiles).count() == 0


def test_grams_keep_to_their_words():
    grams, counts = ranked_grams("Ab, a")
    read = {"".join(chr(g >> s & 0x1FFFFF) for s in (42, 21, 0)).strip("\0"): n for g, n in zip(grams.tolist(), counts)}
    assert read == {"a": 2, "b": 1, " a": 2, "ab": 1, "b ": 1, "a ": 1, " ab": 1, "ab ": 1, " a ": 1}


def test_copies_of_a_text_count_once(spark):
    generator = random.Random(2)
    rows = [(lang, text(generator, lang, 20)) for lang in ("aa", "bb") for _ in range(5)]
    texts = spark.createDataFrame([*rows, ("cc", text(generator, "cc", 20))], "lang string, text string")
    copies = texts.crossJoin(spark.range(20_000)).drop("id").unionByName(texts.filter("lang = 'aa'").limit(1))
    want = {tuple(r) for r in language_profiles(texts).collect()}
    assert {r[0] for r in want} == {"aa", "bb", "cc"}
    assert {tuple(r) for r in language_profiles(copies).collect()} == want
