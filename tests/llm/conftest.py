"""Fixtures shared by the corpus operator tests."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import CLASHING_NAMES


@pytest.fixture(scope="session")
def documents(frame):
    """Build documents from (doc_id, text) pairs, with extra columns that collide with the operators' internal names."""

    def create_documents(rows):
        return frame("doc_id bigint, text string", rows).withColumns(
            dict.fromkeys(CLASHING_NAMES, lit("extra"))
        )

    return create_documents
