import pytest

#: Invented texts with the oddities that real corpora have.
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards box with a jolly vet "
TEXTS = [
    None, "", " \n\t ", "one", "two words", PROSE * 3, PROSE * 3, PROSE * 30,
    "".join(f"word{i} " for i in range(400)), "".join(f"word{i} " for i in range(400) if i != 77),
    "*** ### $$$ " * 40, "same line here\n" * 30, "naïve café — 中文 😀\x0b" * 20, "x" * 5000,
]


@pytest.fixture(scope="session")
def odd_texts():
    """(doc_id, text, source) rows with repeated and missing ids."""
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(TEXTS)]
    return rows + [(5, TEXTS[5], None), (None, "no id at all", "s1"), (None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The rows as a table, with an extra column whose name clashes with results."""
    df = spark.createDataFrame(odd_texts, "doc_id long, text string, source string")
    return df.selectExpr("*", "'mine' as mixture", "'mine' as token_ids", "'mine' as n_words").repartition(3)


@pytest.fixture
def base(odd_docs, tmp_path):
    """The folder that holds the rows as the documents table."""
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.fixture
def empty_base(odd_docs, tmp_path):
    """A folder whose documents table has no rows."""
    odd_docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)
