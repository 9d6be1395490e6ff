"""Tokenizing by distinct words matches SentencePiece's encoding of the full text."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starmill.llm.documents import read_corpus_table
from starmill.llm.queries import token_digests
from starmill.llm.tokenization import decode_documents, encode_documents, load_model
from tests.comparison import assert_same_rows, get_physical_plan, rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, make_edge_case_documents

MODEL = load_model()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)


def tokenize_with_reference(text: str | None) -> tuple[int, bytes, str]:
    ids = REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
    return len(ids), np.array(ids, "<u4").tobytes(), REFERENCE_TOKENIZER.decode(ids)


@pytest.mark.parametrize("block_bytes", [5000, 8 << 20])
def test_edge_case_texts_match_reference_tokenizer(strained_frame, block_bytes):
    random = Random(0)
    parts = [
        "the",
        "ing",
        " ",
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\r",
        "\t",
        "\x00",
        "😀",
        "漢",
    ]
    parts += ["<s>", "<0x41>", "12", "�"]
    docs = make_edge_case_documents() + [
        (n, "".join(random.choices(parts, k=random.randint(1, 12))))
        for n in range(1000)
    ]
    docs_df = strained_frame(
        f"{DOCUMENTS_SCHEMA}, ids string, block string",
        [(*row, "x", None) for row in docs],
    )
    decoded_df = decode_documents(encode_documents(docs_df, MODEL, block_bytes), MODEL)
    assert_same_rows(
        decoded_df, [(doc_id, *tokenize_with_reference(text)) for doc_id, text in docs]
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_encodes_input_with_no_words(frame, docs):
    assert rows(encode_documents(frame(DOCUMENTS_SCHEMA, docs), MODEL)) == [
        (n, *tokenize_with_reference("")[:2]) for n, _ in docs
    ]


def test_null_ids_decode_to_null(frame):
    assert rows(decode_documents(frame("ids binary", [(None,), (b"",)]), MODEL)) == [
        (b"", ""),
        (None, None),
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries(tmp_path):
    # The model is corrupted on purpose.
    (tmp_path / "crossing.model").write_bytes(
        MODEL.replace("▁government".encode(), "gover▁nment".encode())
    )
    with pytest.raises(ValueError, match="crosses"):
        load_model(str(tmp_path / "crossing.model"))


def test_report_matches_reference_tokenizer_without_shuffling_text(spark, medium_dir):
    report_df = token_digests(spark, medium_dir)
    expected = []
    for doc in read_corpus_table(spark, medium_dir).collect():
        count, ids, decoded = tokenize_with_reference(doc.text)
        expected.append(
            (
                doc.doc_id,
                count,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert get_physical_plan(report_df).count("Exchange") == 2
    assert_same_rows(report_df, expected)
