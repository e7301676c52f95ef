"""Check that shuffle size in candidate filtering does not scale with sets times buckets."""

from tests.compare import max_shuffle_write_records, collect_stage_metrics
from tests.llm.samples import create_documents_df
from tillframe.llm import shingles, sieve


def test_shuffle_records_per_set_do_not_grow_with_bucket_count(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 3_000)
    texts = [
        " ".join(f"w{doc_id // 2}-{n}" for n in range(200 + doc_id % 2))
        for doc_id in range(600)
    ]
    corpus = shingles.build_distinct_sets(
        create_documents_df(spark, [*enumerate(texts)]), 5, sieve.probe_share(75)
    )

    def run_candidate_filter():
        assert sieve.filter_candidate_sets(corpus, 75).sets.count() == len(texts)

    assert max_shuffle_write_records(
        collect_stage_metrics(spark, run_candidate_filter)
    ) <= len(texts)
