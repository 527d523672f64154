import pytest

from sockmetrics.llm.workers import send_package

#: Texts made up for the tests: null, empty, blank, without letters, one word, repeated, very long, without spaces.
ODD_TEXTS = [
    None, "", " \n\t ", "123 !?", "word", "word", "Über ÉCOLE ñandú", "a b c d e f g h i j k l m n o p",
    "long text " * 30_000, "x" * 50_000, "漢字かな交じり文" * 500, "it's we'll  don't\r\n\n  end  ",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts under ids with gaps, a null and a repeated id, beside columns that operators also write."""
    send_package(spark)
    ids = [3, 7, None, 20, 21, 21, 40, 41, 42, 50, 60, 61]
    rows = [(i, t, "en", "mine", "mine", 1.5) for i, t in zip(ids, ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, fingerprint string, digest string, score double").repartition(3)
