"""End-to-end pipeline tests with cases for each stage. The low-quality texts and the credential are synthetic."""

import pyarrow.parquet as pq

import corpus_pipeline
from featurerec.llm.tables import BENCHMARK, DOCUMENTS
from featurerec.plans.scratch import materialize
from tests.llm.corpus import TextGenerator, create_documents_df
from tests.support import create_arrow_table, rows

BENCHMARK_ITEM = TextGenerator(25).prose(30)


def write(data_dir, source, records):
    pq.write_table(
        create_arrow_table(records, source.schema), source.path(str(data_dir))
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    generator = TextGenerator(26)
    texts = {n: generator.prose(200) for n in range(100)}
    texts |= {
        100 + n: " ".join(f"{word.upper()}!!" for word in generator.words(80))
        for n in range(10)
    }
    texts |= {
        110: None,
        111: "",
        120: texts[1],
        121: texts[2].lower(),
        130: f"{generator.prose(200)} {BENCHMARK_ITEM}",
    }
    texts |= {
        140: f"{generator.prose(200)} password = madeup123",
        141: generator.prose(9000),
        None: generator.prose(90),
    }
    records = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (3, texts[3])]
    ]
    write(tmp_path, BENCHMARK, [(1, BENCHMARK_ITEM), (2, None)])

    docs_df = create_documents_df(spark, records, DOCUMENTS.schema)
    schema, remaining_ids = docs_df.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 112), [120, 121], [130], []], strict=False
    ):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, str(tmp_path))
        ), remaining_ids - set(dropped_ids)
        assert docs_df.dtypes == schema
        assert {doc_id for (doc_id,) in rows(docs_df.select("doc_id"))} == remaining_ids
    texts[140] = texts[140].replace("password = madeup123", "[REDACTED]")
    actual = rows(docs_df.select("doc_id", "text"))
    assert (len(actual), dict(actual)) == (
        len(remaining_ids),
        {doc_id: texts[doc_id] for doc_id in remaining_ids},
    )
    layout_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path))
    assert {doc_id for (doc_id,) in rows(layout_df.select("doc_id"))} == remaining_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write(tmp_path, DOCUMENTS, [])
    write(tmp_path, BENCHMARK, [])
    layout_df = corpus_pipeline.run(spark, str(tmp_path))
    assert layout_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert rows(layout_df) == []
