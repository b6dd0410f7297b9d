"""Small document tables for the tests; every text in them is made up."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """Documents numbered from 0; ``columns`` gives lists for lang or source."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i],
             len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
