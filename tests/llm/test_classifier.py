import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.classifier import (
    FEATURE_NAMES,
    score_documents,
    extract_text_features,
    train_classifier,
)
from tallyhouse.llm.trees import BoostedTrees
from tests.llm.corpus import junk, make_numbered_docs, prose


def test_trees_learn_interaction_and_vectorized_traversal_matches_naive():
    values = np.random.default_rng(0).random((3000, 3))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 2] > 0.6)).astype(int)
    model = BoostedTrees.fit(values[:2000], labels[:2000])
    assert ((model.probabilities(values[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    def predict_row(row):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert model.probabilities(values[:50]) == pytest.approx(
        [predict_row(row) for row in values[:50]]
    )


def test_text_features_are_independent_of_batching():
    texts = ["go go go", "", "GO# go go go go\nx\nx", "go"]
    batch_features = extract_text_features(pa.array(texts))
    assert batch_features.tolist() == [
        extract_text_features(pa.array([text]))[0].tolist() for text in texts
    ]
    assert not batch_features[1].any()
    features = dict(zip(FEATURE_NAMES, batch_features[2]))
    assert features["words"] == 7 and features["stutter_share"] == 4 / 7
    assert (
        features["upper_share"] == 2 / 19 and features["repeated_line_share"] == 1 / 3
    )


def test_model_trained_on_bounded_sample_classifies_held_out_documents(spark):
    texts = [
        (junk if seed % 5 == 0 else prose)(seed, 40 + seed % 200) for seed in range(900)
    ]
    docs = make_numbered_docs(spark, texts)
    label_rows = [(n, int(n % 5 > 0)) for n in range(600)]
    label_rows += [(None, 0), (601, None), (602, 7), (5000, 0)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = train_classifier(docs, labels, max_rows=400)
    held_out = score_documents(docs, model).filter("doc_id >= 600").collect()
    assert sum(row.predicted == (row.doc_id % 5 > 0) for row in held_out) >= 297
    retrained = train_classifier(
        docs.repartition(3), labels.repartition(5), max_rows=400
    )
    assert np.array_equal(model.leaves, retrained.leaves)


def test_scores_default_to_half_without_labels(spark):
    docs = make_numbered_docs(spark, [None, "", "some text"])
    model = train_classifier(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    scored = score_documents(docs, model).collect()
    assert {(row.score, row.predicted) for row in scored} == {(0.5, 1)}
