from concurrent.futures import ThreadPoolExecutor

import pytest

from trimestra import storage
from trimestra.storage import materialize, drop_scratch_table, scratch_scope


@pytest.fixture
def stored_tables(tmp_path, monkeypatch):
    """Redirect shared storage to ``tmp_path`` and return a function that counts its tables."""
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(tmp_path))
    return lambda: len(list(tmp_path.rglob("_SUCCESS")))


def test_scratch_scope_drops_only_its_own_intermediate_tables(spark, stored_tables):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark) as keep:
        with scratch_scope(spark) as keep_inner:
            intermediate_df = keep_inner(materialize(existing_df).filter("id > 0"))
        drop_scratch_table(materialize(intermediate_df))
        with ThreadPoolExecutor(1) as pool:
            other_thread_df = pool.submit(materialize, existing_df).result()
        result_df = keep(intermediate_df.filter("id > 1"))
        assert stored_tables() == 4
    assert stored_tables() == 3
    assert [df.count() for df in (existing_df, other_thread_df, result_df)] == [3, 3, 1]


def test_scratch_scope_cleans_up_on_error(spark, stored_tables):
    with pytest.raises(LookupError), scratch_scope(spark):
        materialize(spark.range(3))
        raise LookupError
    assert stored_tables() == 0
