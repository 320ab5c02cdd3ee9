import pyarrow.parquet as pq
import pytest

from ebbwatch.sources.tables import table_path


@pytest.fixture(scope="session")
def sample_texts(small_dir) -> dict[int, str]:
    table = pq.read_table(table_path(small_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
