from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Write the sf0.01 documents and pages, plus two rows (id and text only) per edge-case text."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, id_col, text_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        source_table = pq.read_table(data_root / f"sf0.01/{name}.parquet")
        edge_case_rows = [
            {id_col: i, text_col: value}
            for i, value in enumerate(2 * EDGE_CASE_TEXTS, len(source_table))
        ]
        table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(edge_case_rows, source_table.schema)]
        )
        pq.write_table(table.sort_by(id_col), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
