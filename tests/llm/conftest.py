import pytest


@pytest.fixture()
def documents(spark):
    """Made-up documents: null, empty and wordless texts, a repeated row and a clashing column."""
    rows = [(0, "The quick brown fox jumps over the lazy dog near the river bank today", "a"),
            (1, "the quick brown fox jumps over the lazy dog near the river bank today", "a"),
            (2, None, None), (3, "", "b"), (4, " \n\t ", "b"), (5, "one", "c"), (5, "one", "c"),
            (6, "Café 中文 'tis ½ of it_all\n\nline " * 40, "c"), (7, "x" * 30_000, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as copies", "2 as component")
