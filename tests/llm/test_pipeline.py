import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, create_stored_df
from tripmart.scratch import materialize
from tripmart.sources.inputs import table

SCHEMAS = {
    "documents": "doc_id long, text string, source string, doc string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def write_folder(spark, tmp_path):
    def write_tables(**tables):
        for name, schema in SCHEMAS.items():
            create_stored_df(spark, tables.get(name, []), schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_expected_documents(spark, write_folder):
    benchmark_text = generate_text("item", 30)
    texts = {n: generate_text(n, 60) for n in range(60)}
    # "Grawlix" is a synthetic insult used for this test.
    texts |= {n: f"{generate_text(n, 60)} grawlix" for n in range(100, 120)}
    texts |= {
        200: texts[0],
        201: texts[1].upper(),
        202: f"{generate_text(202, 50)} {benchmark_text}",
    }
    texts |= {203: None, 204: ""}
    texts[None] = generate_text("long", 20_000)
    data_dir = write_folder(
        documents=[
            (n, text, [None, "a", "b"][(n or 0) % 3], "x") for n, text in texts.items()
        ],
        labels=[(n, n % 2, int(n >= 100)) for n in [*range(50), *range(100, 116)]]
        + [(None,) * 3],
        benchmark=[(1, benchmark_text)],
    )
    docs, remaining_ids = table(spark, data_dir, "documents"), set(texts)
    expected_removals = [set(range(100, 120)), {0, 203}, {201}, {202}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, expected_removals):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir), name),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == table(spark, data_dir, "documents").dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            remaining_ids, key=str
        )

    mixed_rows = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= remaining_ids and len(
        mixed_rows
    ) > len(remaining_ids)


def test_empty_tables_produce_empty_output(spark, write_folder):
    mixed_df = corpus_pipeline.run(spark, write_folder())
    assert (
        mixed_df.columns == ["doc_id", "text", "source", "doc", "copy"]
        and mixed_df.collect() == []
    )
