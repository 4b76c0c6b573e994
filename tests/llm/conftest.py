"""Edge-case and empty DataFrame fixtures that every corpus operator must handle."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])
