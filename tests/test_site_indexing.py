"""End-to-end tests for site indexing: path pruning, index contents and resuming after a restart."""

import re
from pathlib import Path

import numpy as np
import pytest

from siftmill.operators.retrieval.chunking import to_passages
from siftmill.operators.retrieval.corpus import is_pruned_folder, corpus_relative_path
from siftmill.operators.retrieval.search_store import SearchStore
from siftmill.plans.retrieval import corpus
from siftmill.plans.retrieval.indexing import index_documentation_site
from siftmill.runtime import create_local_df
from siftmill.sources.files import list_files
from siftmill.sources.tables import SCHEMAS
from tests.support import assert_same_rows, collect_by_key, rows, read_table_rows

# A file that can be listed but fails every read.
UNREADABLE_PATH = Path("/proc/self/mem")
PRUNED_PATHS = (
    "_static/deep/a.html",
    "auto_examples/loose.html",
    "auto_examples/other/b.html",
    "modules/generated/c.html",
)
KEPT_PATHS = (
    "api/_hidden.html",
    "auto_examples/impute/d.html",
    "modules/generated/zorvik.metrics.e.html",
)


def site_file_path(data_dir: Path, relative_path: str) -> Path:
    (data_dir / "corpus" / relative_path).parent.mkdir(parents=True, exist_ok=True)
    return data_dir / "corpus" / relative_path


def write_page(data_dir: Path, relative_path: str, word: str = "word") -> None:
    site_file_path(data_dir, relative_path).write_text(
        f"<main><h1>Title</h1>{f'{word} ' * 20}</main>"
    )


@pytest.mark.skipif(not UNREADABLE_PATH.exists(), reason="needs the proc file system")
def test_pruned_files_are_never_opened_and_pruned_folders_never_listed(spark, tmp_path):
    for path in PRUNED_PATHS:
        site_file_path(tmp_path, path).symlink_to(UNREADABLE_PATH)
    for path in KEPT_PATHS:
        write_page(tmp_path, path)
    site_file_path(tmp_path, "empty.html").touch()
    assert collect_by_key(
        corpus.preprocess_corpus(spark, str(tmp_path)), "source_path"
    ).keys() == set(KEPT_PATHS)
    kept_by_path = collect_by_key(
        corpus.prune_corpus_paths(spark, str(tmp_path)), "source_path", "kept"
    )
    assert kept_by_path == dict.fromkeys(PRUNED_PATHS, False) | dict.fromkeys(
        [*KEPT_PATHS, "empty.html"], True
    )
    listed_files = collect_by_key(
        list_files(
            spark, tmp_path.as_uri(), "corpus", is_pruned_folder(corpus_relative_path())
        ),
        "file_path",
    )
    assert listed_files.keys() == {
        f"corpus/{path}" for path in [*KEPT_PATHS, *PRUNED_PATHS[1::2], "empty.html"]
    }
    with pytest.raises(Exception, match="Input/output error"):
        rows(corpus.extract_page_text(spark, str(tmp_path)))


def test_indexes_contain_all_chunks_of_stored_pages(spark, data):
    headings = collect_by_key(
        corpus.extract_page_outline(spark, data), "source_path", "sections"
    )
    documents = {}
    for page in rows(corpus.preprocess_corpus(spark, data), "source_path"):
        sections = [
            heading for heading in headings[page["source_path"]].split("\n") if heading
        ]
        documents.setdefault(
            page["doc_id"], page | {"metadata": {"sections": sections}}
        )
    chunks_df = to_passages(
        create_local_df(spark, list(documents.values()), SCHEMAS["parsed_docs"])
    ).select("*", "metadata.*")
    stop_words = {row["word"] for row in read_table_rows(data, "stop_words")}
    indexed_rows = rows(index_documentation_site(spark, data))
    for row in indexed_rows:
        token_count = sum(
            word.isascii() and word not in stop_words
            for word in re.findall(r"\w\w+", row["content"].lower())
        )
        assert (row.pop("token_count"), np.linalg.norm(row.pop("embedding"))) == (
            token_count,
            pytest.approx(min(token_count, 1)),
        )
    assert_same_rows(indexed_rows, rows(chunks_df.select(*indexed_rows[0])))


def test_restart_reruns_only_incomplete_steps(spark, tmp_path, output, monkeypatch):
    def run_indexing(**options) -> tuple[set[str], list[int]]:
        indexed_rows = rows(
            index_documentation_site(spark, str(tmp_path), output=output, **options)
        )
        write_counts = [
            len(list(Path(output, name).iterdir()))
            for name in ("processed", "collections", "postings")
        ]
        return {row["content"].split()[-1] for row in indexed_rows}, write_counts

    def interrupt(*_):
        raise InterruptedError

    write_page(tmp_path, "api/a.html", "first")
    write_page(tmp_path, "api__a.html", "shadowed")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SearchStore, "write_keywords", interrupt)
        run_indexing()
    write_page(tmp_path, "api/a.html", "second")
    assert run_indexing() == run_indexing() == ({"first"}, [1, 1, 1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SearchStore, "forget", interrupt)
        run_indexing(force=True)
    assert run_indexing() == ({"second"}, [2, 2, 2])
