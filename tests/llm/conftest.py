import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from (doc_id, text, lang) rows, with extra columns whose names operators also use."""
    def build(rows):
        return spark.createDataFrame(
            [(i, text, lang, "made up", None if text is None else len(text), "x", "y") for i, text, lang in rows],
            "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, score string")

    return build
