import pytest

from bequestry.llm.pieces import Vocabulary
from tests.llm.support import make_edge_case_rows, prose, write_corpus


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    rows = [
        (*row, (None, "xx", "yy")[i % 3]) for i, row in enumerate(make_edge_case_rows())
    ]
    labels = [
        (4, 0),
        (4, 0),
        (7, 0),
        (10, 1),
        (15, 1),
        (15, 0),
        (1, None),
        (None, 1),
        (99, 1),
    ]
    passage = " ".join(prose(4, 70).split()[20:45])
    items = [
        (9, passage.upper()),
        (10, passage),
        (10, passage),
        (2, "one, TWO"),
        (3, None),
    ]
    items += [(4, "?!"), (None, "日本語"), (5, "ab " * 12)]
    return write_corpus(tmp_path_factory.mktemp("odd"), rows, labels, items)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory) -> str:
    rows = [(1, None, "xx"), (2, "", "yy")]
    labels = [(1, 1), (2, 0)]
    return write_corpus(tmp_path_factory.mktemp("blank"), rows, labels, [(1, "")])
