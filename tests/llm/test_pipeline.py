import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from gaugehouse.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_NAME
from gaugehouse.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    table,
    sort_rows,
)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    def make_text(seed, *suffixes):
        return " ".join([*random_words(seed, 60), *suffixes])

    benchmark_text = make_text(1000)
    clean = [(i, make_text(i)) for i in range(60)]
    # The toxic text and the email address are synthetic.
    toxic = [(i, make_text(i, "nitwit", f"w{i}", "nitwit")) for i in range(100, 140)]
    duplicate = (200, make_text(0).upper())
    contaminated = (201, make_text(201, benchmark_text))
    pii_doc, redacted_doc = (
        (202, make_text(202, value)) for value in ("jo@example.com", "[EMAIL]")
    )
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean + toxic[:30]]
    tables = {
        "documents": documents(
            spark,
            [*EDGE_CASE_DOCUMENTS, *clean, *toxic, duplicate, contaminated, pii_doc],
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    actual = []
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        *token_ids, last_token_id = np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        assert last_token_id == END_OF_DOCUMENT_ID
        actual.append((piece.doc_id, tokenizer.decode(token_ids)))
    assert sort_rows(actual) == sort_rows(
        {*EDGE_CASE_DOCUMENTS, *clean, redacted_doc} - {(-1, None), (-2, "")}
    )
