"""Per-stage and end-to-end tests for the corpus pipeline."""

import corpus_pipeline
from feedwarden.llm.queries import (
    near_duplicate_groups,
    quality_verdicts,
    toxicity_scores,
)
from feedwarden.sources.formats import read_table, write_and_reread
from tests.helpers import collect_sorted, collect_rows
from tests.llm.odd_corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_texts_by_id,
    with_clashing_columns,
)


def test_packed_documents_passed_every_stage(spark, sample_tables):
    packed_ids = set(collect_rows(corpus_pipeline.run(spark, sample_tables), "doc_id"))
    valid_ids = set(
        collect_rows(
            toxicity_scores(spark, sample_tables).filter("predicted = 0"), "doc_id"
        )
    )
    valid_ids &= set(
        collect_rows(quality_verdicts(spark, sample_tables).filter("kept"), "doc_id")
    )
    component_by_doc = dict(
        collect_rows(
            near_duplicate_groups(spark, sample_tables), "doc_id", "component_id"
        )
    )
    texts = read_texts_by_id(sample_tables)

    assert packed_ids < valid_ids
    assert len({texts[doc_id].lower() for doc_id in packed_ids}) == len(packed_ids)
    assert sorted(map(component_by_doc.get, packed_ids)) == sorted(
        set(map(component_by_doc.get, valid_ids))
    )


def test_stages_preserve_schema_on_duplicated_edge_case_rows(
    spark, odd_corpus, tmp_path
):
    source_df = with_clashing_columns(read_table(spark, odd_corpus, "documents"))
    docs_df = source_df.union(source_df)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_and_reread(
            stage(spark, docs_df, odd_corpus), str(tmp_path / name)
        )
        assert docs_df.dtypes == source_df.dtypes
    assert collect_sorted(docs_df, "text") == sorted(
        [generate_prose(2, 50), generate_prose(3, 2000).upper(), EDGE_CASE_TEXTS[-1]]
    )
    assert set(
        collect_rows(corpus_pipeline.pack(spark, docs_df, odd_corpus), "doc_id")
    ) == {15, 17, 20}


def test_empty_corpus_produces_empty_output(spark, empty_corpus, tmp_path):
    corpus_pipeline.main([empty_corpus, str(tmp_path / "pieces")])
    assert spark.read.parquet(str(tmp_path / "pieces")).isEmpty()
