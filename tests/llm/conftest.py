import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def frame(spark):
    """Rows as a DataFrame with (doc_id, text) or any other schema."""
    return lambda rows, schema="doc_id bigint, text string": spark.createDataFrame(rows, schema)
