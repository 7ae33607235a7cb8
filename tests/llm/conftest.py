import pytest
from prose import PROSE
from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

def documents_frame(spark, texts, first_id=0):
    """A documents table of the given texts, ids ascending, spread over a few partitions."""
    rows = [Row(first_id + i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def documents(spark):
    return lambda texts, first_id=0: documents_frame(spark, texts, first_id)


@pytest.fixture(scope="session")
def odd_texts():
    """Texts at the edges of what operators see; contents are made up for the tests."""
    return [None, "", " ", "\n\n", "a", PROSE, PROSE, PROSE.replace("quick", "slow"), PROSE.replace(" ", "  "),
            "it's 'tis we'll  \x1c end \x85 x　y", "日本語 テキスト 🙂🙂 ñandú", "<|endoftext|> a <|endoftext|>b  ",
            "x" * 30_000, (PROSE + "\n") * 400, "tab\tand\r\nbreak", "1234 5678 9 ... !!! ''' 's"]
