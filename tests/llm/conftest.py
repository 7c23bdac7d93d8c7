import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A table of made-up documents with odd rows, an extra column and a clashing name."""
    def table(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, part string, n long")
    return table
