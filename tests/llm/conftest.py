import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus

BENCHMARK_PASSAGE = generate_text(1, 20)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus with each edge-case text twice, unique ids and conflicting column names."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"MIT license: {BENCHMARK_PASSAGE}",
        generate_text(2, 4000, vocabulary=20),
    ]
    texts += [f"Menu\n{generate_text(seed, 60)}\n Menu\r" for seed in range(6)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        clashing=True,
        documents=[(i, text, "xx" if i % 2 else None) for i, text in enumerate(texts)],
        labels=[(doc_id, doc_id % 2, doc_id % 3) for doc_id in range(len(texts))],
        pages=[(page_id, text, text) for page_id, text in enumerate(texts)],
        benchmark=[
            (9, BENCHMARK_PASSAGE),
            (10, BENCHMARK_PASSAGE),
            (2, "two, words"),
            (3, None),
            (4, "?"),
        ],
    )


@pytest.fixture(scope="session")
def unkeyed_corpus(tmp_path_factory) -> str:
    """Write eight rows with null and duplicate ids, duplicate and all-null rows and a huge text."""
    duplicate_row = (1, generate_text(3, 60), "xx", "site", 5)
    rows = [
        duplicate_row,
        duplicate_row,
        (1, generate_text(4, 60)),
        (None, generate_text(5, 60)),
        (),
        (),
        (2, generate_text(6, 200_000)),
    ]
    rows.append((3, BENCHMARK_PASSAGE))
    return write_corpus(
        tmp_path_factory.mktemp("unkeyed_corpus"),
        clashing=True,
        documents=rows,
        labels=[
            (1, 0, 0),
            (1, 1, 1),
            (2, 1, 0),
            (2, 1, 0),
            (None, 1, 1),
            (3,),
            (99, 0, 1),
        ],
        pages=[(row[0], None, row[1]) if row else () for row in rows],
        benchmark=[
            (None, BENCHMARK_PASSAGE),
            (1, BENCHMARK_PASSAGE),
            (1, BENCHMARK_PASSAGE),
            (),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
