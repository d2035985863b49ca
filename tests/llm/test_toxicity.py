import pytest

from gaugehouse.llm import queries, toxicity
from tests.comparison import get_dataset_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_exported_rows,
    random_words,
    table,
    sort_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    return queries.load(spark, get_dataset_path("sf0.1"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return queries.train_toxicity_model(corpus, get_dataset_path("sf0.1"))


def test_recall_and_precision_on_held_out_documents(corpus, model):
    labels = dict(read_exported_rows("labels", "doc_id", "toxic", size="sf0.1"))
    scores = toxicity.score_documents(
        corpus.filter(queries.is_held_out()), model
    ).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.97


def test_drops_only_toxic_rows_regardless_of_insult_position(spark, model):
    clean_rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, " ".join(random_words(1, 100_000))),
        (2, "x" * 100_000),
    ]
    # The insults below are synthetic test data.
    long_toxic_text = " ".join(random_words(2, 2000) + ["stupid moron"] * 20)
    toxic_rows = [(3, "You IDIOT, you clown!"), (4, long_toxic_text)]
    filtered_df = toxicity.drop_toxic(documents(spark, clean_rows + toxic_rows), model)
    assert sort_rows(filtered_df) == sort_rows(documents(spark, clean_rows))
    assert toxicity.drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(-1, 0), (-4, 0), (-4, 0), (-5, None), (None, 1), (9, 1)]]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    documents_df = documents(spark, EDGE_CASE_DOCUMENTS)
    scores_df = toxicity.score_documents(
        documents_df, toxicity.train(documents_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert [0 <= row.score <= 0.5 for row in scores_df.collect()] == [True] * len(
        EDGE_CASE_DOCUMENTS
    )
