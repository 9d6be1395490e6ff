"""Test that each corpus pipeline stage's changes propagate to the tokenized output."""

from random import Random

import numpy as np
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starmill.llm.tokenization import load_model
from starmill.sources.scratch import materialize
from tests.comparison import rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, make_edge_case_documents, generate_prose
from tests.made_up import write_parquet_file

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, n_chars long, kept string, row string, contaminated string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet_file(
            data_dir / f"{name}.parquet",
            StructType.fromDDL(schema),
            tables.get(name, []),
        )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    rng = Random(1)
    first_body = generate_prose(rng, 4)
    footer = generate_prose(rng, 1)
    long_line = generate_prose(rng, 1, 30)
    item = generate_prose(rng, 1)
    second_body = generate_prose(rng, 4)
    texts = make_edge_case_documents() + [
        (20, f"{first_body}\n{footer}"),
        (21, f"{second_body}\n{footer}!"),
        (22, generate_prose(rng, 20).replace(" ", "$$$ ")),
        (23, long_line),
        (24, f"{long_line} And a few more words."),
        (25, f"{generate_prose(rng, 4)} {item}"),
    ]
    documents = [
        (doc_id, text, None, text and len(text) or None, "mine", None, "no")
        for doc_id, text in texts
    ]
    labels = [
        (4, 1, 0),
        (6, 1, 0),
        (7, 1, 0),
        (20, 1, None),
        (22, 0, 0),
        (None, None, None),
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, item)]
    )

    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs.select("doc_id"))])
    assert ids_by_stage == [
        [4, 5, 5, 6, 7, 8, 8, 20, 21, 23, 24, 25, None, None],
        [4, 5, 5, 6, 8, 8, 20, 21, 23, 24, 25, None],
        [4, 5, 6, 8, 8, 20, 21, 23, 25, None],
        [4, 5, 6, 8, 8, 20, 21, 23, None],
    ]
    assert rows(docs.filter("doc_id = 21")) == [
        (21, second_body, None, len(second_body), "mine", None, "no")
    ]

    tokenizer = SentencePieceProcessor(model_proto=load_model())
    tokens = corpus_pipeline.run(spark, data_dir).collect()
    decoded = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist()))
        for row in tokens
    ]
    assert rows(decoded) == rows(docs.select("doc_id", "text"))


def test_retains_document_of_short_lines_after_removing_duplicate_footer(
    spark, frame, tmp_path
):
    footer = generate_prose(Random(0), 1)
    short_lines = "Two eggs\nA cup of flour\nSome salt"
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(1, footer), (2, f"{short_lines}\n{footer}"), (3, f"Some salt\n\n{footer}")],
    )
    assert rows(corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))) == [
        (1, footer),
        (2, short_lines),
    ]


def test_detects_contamination_after_dedup_removes_middle_line_of_item(
    spark, frame, tmp_path
):
    # The benchmark item is synthetic.
    rng = Random(2)
    question = "Which of these rivers runs through the most lands?"
    choice = "None of the above".rjust(50)
    item = f"{question}\n{generate_prose(rng, 1)}\n{choice}"
    contaminated_docs = [
        (doc_id, f"{generate_prose(rng, 1)} {item} {generate_prose(rng, 1)}")
        for doc_id in (1, 2)
    ]
    clean_doc = (3, f"{generate_prose(rng, 1)} {choice}")
    data_dir = write_corpus(tmp_path, benchmark=[(1, item)])

    docs = materialize(
        corpus_pipeline.remove_repeated_lines(
            spark, frame(DOCUMENTS_SCHEMA, [*contaminated_docs, clean_doc]), data_dir
        )
    )
    assert [item in text for _, text in rows(docs)] == [True, False, False]
    assert rows(corpus_pipeline.remove_benchmark_leaks(spark, docs, data_dir)) == [
        clean_doc
    ]


def test_detects_contamination_from_combined_short_first_and_last_lines_after_dedup(
    spark, frame, tmp_path
):
    # The benchmark item is synthetic.
    rng = Random(3)
    instruction = "Read the passage below."
    question = "Which river does it describe?"
    item = f"{instruction}\n{generate_prose(rng, 2)}\n{question}"
    contaminated_docs = [
        (doc_id, f"{generate_prose(rng, 1)} {item} {generate_prose(rng, 1)}")
        for doc_id in (1, 2)
    ]
    clean_doc = (3, f"{instruction} {generate_prose(rng, 1)}")
    data_dir = write_corpus(tmp_path, benchmark=[(1, item), (2, None), (3, "\n")])

    docs = materialize(
        corpus_pipeline.remove_repeated_lines(
            spark, frame(DOCUMENTS_SCHEMA, [*contaminated_docs, clean_doc]), data_dir
        )
    )
    assert [item in text for _, text in rows(docs)] == [True, False, False]
    assert rows(corpus_pipeline.remove_benchmark_leaks(spark, docs, data_dir)) == [
        clean_doc
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        tokens.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and tokens.count() == 0
    )
