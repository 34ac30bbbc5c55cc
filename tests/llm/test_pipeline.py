"""The stages of the corpus pipeline, one after the other, on made-up rows."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    chance = random.Random(8)
    words = ["".join(chance.choices("etaoinshrdlucmfwyp", range(18, 0, -1), k=chance.randint(2, 8))) for _ in range(3000)]

    def prose() -> str:
        return " ".join(chance.choices(words, [1 / (i + 60) for i in range(3000)], k=400)) + "."

    clean = [(i, prose()) for i in range(40)]
    rows = clean + [(100, clean[3][1]), (101, clean[3][1] + " end"), (200, "too short"), (201, "spam " * 500), (202, None)]
    docs = spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(40))
