import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Builds a table of documents from (id, text) or (id, text, source); all texts are made up for the tests."""
    def build(rows: list[tuple]) -> DataFrame:
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build


#: Null and empty texts, white space, a text without spaces, repeated rows, one id on two texts, a null id.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "x" * 5000), (5, "same row"), (5, "same row"), (6, "one id"), (6, "two texts"),
       (None, "no id"), (7, "é ß İ 💡 \x00 end.")]
