import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, in several partitions, with any more columns given as literals."""
    from pyspark.sql import functions as F

    def make(rows, **more):
        full = [(i, t, None, None, None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, COLUMNS).repartition(3).withColumns({k: F.lit(v) for k, v in more.items()})
    return make


@pytest.fixture(scope="session")
def corpus(spark, mid_dir):
    """The documents table and its rows as a dict of texts by id."""
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    return docs, {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up odd rows: NULLs, empty and blank texts, a repeated row, a long text, rows without an id."""
    long = " ".join(f"word{k % 997} thing{k % 13}." for k in range(30_000))
    return [(1, None), (2, ""), (3, "  \n\t\n"), (4, "Plain text here"), (4, "Plain text here"), (5, long),
            (None, "No id at all"), (None, None), (6, "日本語 ☃ \U0001F600 \x1c\x85 end")]
