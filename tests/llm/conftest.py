import pytest

from tests.llm.corpus import EDGE_CASE_DOC_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(frame):
    return frame(make_edge_case_rows(), EDGE_CASE_DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([], EDGE_CASE_DOC_SCHEMA)
