import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    write_table,
)
from tests.support import (
    collect_dicts,
    create_df,
    get_sample_data_dir,
    collect_sorted_tuples,
)
from tillhouse.llm import queries
from tillhouse.llm.quality_classifier import drop_low_quality, train_quality_model
from tillhouse.llm.text_cnn import fit_cnn, hash_words
from tillhouse.llm.toxicity import (
    calibrate_language_thresholds,
    score_toxicity,
    train_toxicity_model,
)
from tillhouse.llm.training import SampleLimits, collect_sample

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [
    (1, 0),
    (2, 1),
    (4, 0),
    (4, 1),
    (5, None),
    (6, 1),
    (6, 1),
    (7, 0),
    (None, 1),
    (99, 1),
]
CLASSIFIERS = [(queries.toxicity, "toxic"), (queries.quality_classifier, "quality")]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(("query", "kind"), CLASSIFIERS)
def test_holdout_accuracy(spark, query, kind):
    data_dir = get_sample_data_dir("sf0.1")
    predictions = {row["doc_id"]: row for row in collect_dicts(query(spark, data_dir))}
    assert len(predictions) == len(read_rows(data_dir, "documents"))
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    confusion_matrix = Counter(
        (label[kind], predictions[label["doc_id"]]["predicted"])
        for label in read_rows(data_dir, "labels")
        if is_held_out(label["doc_id"])
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] > 0.97 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        > 0.97 * confusion_matrix.total()
    )


@pytest.mark.parametrize(("query", "kind"), CLASSIFIERS)
def test_scores_ignore_holdout_labels_languages_and_sources(
    spark, sample, tmp_path, query, kind
):
    docs = [
        (row["doc_id"], row["text"], "xx", None)
        for row in read_rows(sample, "documents")
    ]
    labels = [
        (row["doc_id"], row[kind] ^ is_held_out(row["doc_id"]))
        for row in read_rows(sample, "labels")
    ]
    write_table(tmp_path, "documents", DOCUMENT_SCHEMA, docs[::-1])
    modified_dir = write_table(tmp_path, "labels", f"doc_id bigint, {kind} int", labels)
    scores = [
        dict(collect_sorted_tuples(query(spark, data_dir), "doc_id", "score"))
        for data_dir in (sample, modified_dir)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        (EDGE_CASE_ROWS, EDGE_CASE_LABELS),
        (EDGE_CASE_ROWS, [(4, 1)]),
        (EDGE_CASE_ROWS, []),
        ([], EDGE_CASE_LABELS),
    ],
    ids=["odd labels", "one class", "no labels", "no documents"],
)
def test_scores_every_edge_case_row(spark, rows, labels):
    docs = documents(spark, rows)
    labels = create_df(spark, LABEL_SCHEMA, labels)
    quality_df = docs.select(
        "doc_id", train_quality_model(docs, labels).score().alias("score")
    )
    for scored_df in (
        quality_df,
        score_toxicity(docs, train_toxicity_model(docs, labels)),
    ):
        scores = collect_sorted_tuples(scored_df, "doc_id", "score")
        assert Counter(doc_id for doc_id, _ in scores) == Counter(
            row[0] for row in rows
        )
        assert all(0 <= score <= 1 for _, score in scores)
        assert dict(scores).get(1) == dict(scores).get(2)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [(n, "x" * n) for n in range(1, 101)])
    labels = create_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(1000)])
    assert len(collect_sample(docs, labels, SampleLimits(rows=30)).texts) == 30
    assert collect_sample(
        docs, labels, SampleLimits(text_bytes=11)
    ).doc_ids.tolist() == [1, 2, 3, 4]


def test_quality_model_generalises_to_unseen_vocabulary(spark):
    # Deliberately corrupt half of the texts by uppercasing them or repeating each word.
    transforms = [
        str,
        str.upper,
        str,
        lambda text: " ".join(np.repeat(text.split()[:12], 5)),
    ]
    rows = [(n, transforms[n % 4](generate_text(60, n))) for n in range(120)]
    labels = create_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(120)])
    model = train_quality_model(documents(spark, rows), labels)
    unseen_text = generate_text(60, 0).translate(str.maketrans("aeiou", "qwxyj"))
    docs = documents(
        spark, [(n, transform(unseen_text)) for n, transform in enumerate(transforms)]
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(0,), (2,)]


def test_cnn_detects_learned_phrase_at_end_of_long_text():
    phrases = ["blip and zork", "zork blip"]
    texts = [
        f"{generate_text(8, n)} {phrases[n % 2]} {generate_text(8, -n)}"
        for n in range(400)
    ]
    texts += [generate_text(20, n) for n in range(400, 800)]
    labels = np.array([0, 1] * 200 + [0] * 400)
    model = fit_cnn([hash_words(text.encode()) for text in texts], labels)
    non_toxic, toxic = (
        hash_words(f"{generate_text(40_000, 1)} {phrase}".encode())
        for phrase in phrases
    )
    assert model.margin(non_toxic) < 0 < model.margin(toxic)


def test_calibrates_threshold_per_language(spark):
    examples = [
        ("shy", 1, 0.305),
        ("shy", 0, 0.1),
        ("loud", 1, 0.9),
        ("loud", 0, 0.695),
    ] * 990
    examples += [("rare", 1, 0.305), ("rare", 0, 0.1), ("clean", 0, 0.9)] * 10
    thresholds_df = calibrate_language_thresholds(
        spark.createDataFrame(examples, ["lang", "label", "score"])
    )
    assert dict(collect_sorted_tuples(thresholds_df)) == pytest.approx(
        {"shy": 0.302, "loud": 0.698, "rare": 0.4}
    )
