import pytest

from driftcut.llm import queries, queries_sql
from tests.helpers import assert_same_rows
from tests.llm.corpus import run_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["archives", "repeats", "contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, sql))
