"""Check that each corpus job with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from starblend.llm import queries
from tests.brute_force import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicate_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
    queries.language_model_scores: queries.LANGUAGE_MODEL_SCORES_SQL,
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, sql, job):
    assert_same_rows(job(spark, data_dir).collect(), sql(SQL_BY_QUERY[job]))
