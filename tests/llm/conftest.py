import pytest

from tests.llm.support import Document
from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_documents(tiny_site) -> list[Document]:
    return [(row["doc_id"], row["text"]) for row in read_rows(tiny_site, "documents")]
