import pytest


@pytest.fixture()
def docs(spark):
    """Build documents from texts, with doc_id from 1 and an extra column whose name results also use."""

    def build(texts, **columns):
        rows = [(i + 1, text, "kept", *(values[i] for values in columns.values())) for i, text in enumerate(texts)]
        kinds = "".join(f", {name} {'int' if name == 'quality' else 'string'}" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string, score string{kinds}")

    return build
