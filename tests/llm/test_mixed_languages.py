"""Texts that mix languages stay in the corpus."""

from __future__ import annotations

import random

import corpus_pipeline

# invented words, so that no test text is real prose
SYLLABLES = {"en": "the ing tion and sh er on", "de": "sch ung keit der ein ich au", "fi": "kää yö llä ssa nen tta ii"}


def made_up(n: int, seed: int, lang: str) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 3))) for _ in range(n))


def test_a_text_of_three_languages_is_kept(spark):
    rows = [(10 * i + k, made_up(80, 10 * i + k, lang), lang, "a", 0) for i in range(20) for k, lang in enumerate(SYLLABLES)]
    mixed = " ".join(made_up(n, n, lang) for lang, n in zip(SYLLABLES, (40, 35, 25)))
    rows += [(1000, mixed, None, "a", 0), (1001, "12 34 !!", None, "a", 0), (None, mixed, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept[1000] == "en"
    assert set(kept) == {r[0] for r in rows} - {1001, None}
