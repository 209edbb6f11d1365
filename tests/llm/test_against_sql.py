"""Corpus jobs against SQL over the same tables."""

from __future__ import annotations

import pytest

from cobuy.llm import exact_copies, hard_negatives, jobs, source_terms
from tests.conftest import duck_views, normalise

JOBS = {
    "exact_copy_groups": (jobs.exact_copy_groups, exact_copies.EXACT_COPIES_SQL),
    "mined_negatives": (jobs.mined_negatives, hard_negatives.HARD_NEGATIVES_SQL),
    "source_divergence": (jobs.source_divergence, source_terms.SOURCE_DIVERGENCE_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_gives_the_rows_of_its_sql(spark, data_dir, sample, name):
    job, sql = JOBS[name]
    found = job(spark, f"{data_dir}/{sample}")
    wanted = duck_views(f"{data_dir}/{sample}").execute(sql)
    assert found.columns == [c[0] for c in wanted.description]
    rows = wanted.fetchall()
    assert rows
    assert normalise(map(tuple, found.collect())) == normalise(rows)
