"""Small document tables for the tests of the corpus operators; all texts are made up here."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, owner string, rows long"


def documents(spark, texts, sources=None, ids=None):
    """Documents with two extra columns whose names operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), "x", 7) for i, t, s in zip(ids, texts, sources)], DOCUMENTS)
