"""End-to-end tests of the pipeline stages on synthetic cases, and of all jobs on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.samples import (
    SYLLABLES,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_into_words,
)
from tillframe.llm import jobs
from tillframe.session import create_local_dataframe, materialize, run_concurrently

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

JOBS = [
    corpus_pipeline.run,
    jobs.quality_verdicts,
    jobs.language_model_scores,
    jobs.mixture_rates,
    jobs.near_duplicate_groups,
    jobs.packing_plan,
    jobs.main_texts,
    jobs.identified_languages,
    jobs.document_shards,
    jobs.archive_round_trip,
    jobs.nearest_embeddings,
]


def write_input_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = add_conflicting_columns(
            create_local_dataframe(spark, tables.get(name, []), schema)
        )
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    languages = list(SYLLABLES) * 200
    clean_rows = [
        (doc_id, generate_text(f"clean {doc_id}", 150, lang), lang)
        for doc_id, lang in enumerate(languages, 1000)
    ]
    low_quality_rows = [
        (2000 + seed, generate_text(seed, 150).replace(" ", " | "), "en")
        for seed in range(20)
    ]
    unknown_lang_row = (
        3000,
        " ".join(a + b for a in "бвгдежзи" for b in "клмнопрс"),
        None,
    )
    duplicate_rows = [
        (4000, clean_rows[0][1], "en"),
        (4001, clean_rows[1][1] + " ein ach", "de"),
    ]
    edge_case_rows = [(*row, None) for row in make_edge_case_documents()]
    rows = [
        (*row, row[2] and "web", None)
        for row in [
            *clean_rows,
            *low_quality_rows,
            unknown_lang_row,
            *duplicate_rows,
            *edge_case_rows,
        ]
    ]
    labels = [*[(row[0], 1, 0) for row in clean_rows + edge_case_rows], (3, None, None)]
    data_dir = write_input_tables(spark, tmp_path, documents=rows, labels=labels)

    docs = jobs.read_table(spark, data_dir, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir), name)
        before, after = Counter(collect_rows(docs)), Counter(collect_rows(output_df))
        assert output_df.dtypes == docs.dtypes and after <= before
        docs, dropped_ids[name] = output_df, sorted(
            row[0] or 0 for row in (before - after).elements()
        )
    assert dropped_ids["quality"] == [*range(8), *range(2000, 2020)]
    assert dropped_ids["language"] == [3000]
    assert dropped_ids["near_duplicates"] == [500, 4000, 4001]

    word_counts = Counter()
    for row in docs.collect():
        word_counts[row.lang or "en"] += len(split_into_words(row.text))
    assert dropped_ids["mixing"]
    assert word_counts["en"] / word_counts.total() == pytest.approx(
        0.5 / 0.88, abs=0.04
    )
    chunks_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    packed_ids_df = chunks_df.filter("start = 0").select("doc_id")
    assert Counter(collect_rows(packed_ids_df)) == Counter(
        collect_rows(docs.select("doc_id"))
    )


@pytest.mark.parametrize("given", [(500, 190, 190), (1500, 190, 600)])
def test_mixing_downsamples_only_as_required_by_scarcest_language(
    spark, tmp_path, given
):
    languages = Counter(dict(zip(SYLLABLES, given, strict=True))).elements()
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang, "web", None)
        for doc_id, lang in enumerate(languages)
    ]
    data_dir = write_input_tables(
        spark, tmp_path, documents=rows, labels=[(row[0], 1, 0) for row in rows]
    )
    docs = jobs.read_table(spark, data_dir, "documents")
    mixed_df = corpus_pipeline.mix_to_targets(spark, docs, data_dir)
    doc_counts = Counter(row.lang for row in mixed_df.collect())
    assert [doc_counts[lang] for lang in SYLLABLES] == pytest.approx(
        [500, 190, 190], rel=0.15
    )
    assert doc_counts["de"] == pytest.approx(190, rel=0.01)


def test_pipeline_packs_generated_documents_without_truncation(spark, small_data):
    chunks_pdf = corpus_pipeline.run(spark, small_data).toPandas()
    low_quality_pdf = (
        jobs.read_table(spark, small_data, "labels").filter("quality = 0").toPandas()
    )
    assert (
        chunks_pdf.doc_id.nunique() > 50
        and not chunks_pdf.doc_id.isin(low_quality_pdf.doc_id).any()
    )
    assert (
        chunks_pdf.groupby("doc_id").length.transform("sum") == chunks_pdf.doc_tokens
    ).all()
    assert (chunks_pdf.ids.map(len) == 4 * chunks_pdf.length).all()


def test_all_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path)
    assert run_concurrently(
        spark, lambda job: job(spark, data_dir).collect(), JOBS
    ) == [[]] * len(JOBS)
