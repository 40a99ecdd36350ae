import pytest

from barflow.llm import queries, sql
from tests.llm.support import run_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_components", "benchmark_overlap", "texts_without_boilerplate"],
)
def test_query_matches_sql(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir),
        run_sql(getattr(sql, name.upper()), sample_dir),
    )
