"""Test the toxic passage scan against brute force and the model's accuracy on held-out data."""

import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from photolocus.llm import jobs, toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    sort_rows,
    prose,
    get_sample_dir,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for insults.
INSULTS = ["grobnik", "grobniks", "zarf", "mulchwit", "snerd"]


def make_synthetic_text(doc_id: int) -> str:
    """Generate a document's text, inserting three insults if its ID is a multiple of five."""
    rng = random.Random(doc_id)
    words = prose(20 + doc_id % 90, seed=doc_id).split()
    for insult in rng.sample(INSULTS, 3 if doc_id % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def reference_max_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find all maximal segments by taking the shortest highest-scoring one and recursing on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    best_segment = (offset + start, offset + end - 1, total)
    return [
        *reference_max_segments(scores[:start], offset),
        best_segment,
        *reference_max_segments(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(1000 + i, f"{make_synthetic_text(5)} bystander") for i in range(300)]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (777, 1),
        (9001, 0),
        (9002, 0),
        (9004, 0),
        (9007, 0),
    ]
    rows = (
        [(i, make_synthetic_text(i)) for i in range(400)]
        + duplicates
        + EDGE_CASE_DOCUMENTS
    )
    return toxicity.fit(
        documents(spark, rows), make_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_scan_finds_all_maximal_segments(scores):
    segments = toxicity.maximal_segments(
        [(position, score) for position, score in enumerate(scores) if score > 0],
        cost=2,
    )
    assert [
        (first, last, sum_after - sum_before)
        for first, last, sum_before, sum_after in segments
    ] == reference_max_segments(scores)


def test_classifies_unseen_documents_correctly(spark, model):
    scored_rows = model.score(
        documents(spark, [(i, make_synthetic_text(i)) for i in range(2000, 2200)])
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored_rows)


def test_locates_short_toxic_passages_in_long_text(spark, model):
    passages = ["Zarf, you GROBNIKISH snerd", "mulchwit zarf snerd"]
    text = f"İ {prose(9000, seed=1)} {passages[0]}! {prose(9000, seed=2)} {passages[1]}"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert (
        row.score > 0.5
        and [text[passage.start : passage.end] for passage in row.passages] == passages
    )


def test_duplicate_toxic_documents_do_not_add_benign_words_to_lexicon(model):
    assert "bystander" not in model.log_odds and all(
        insult in model.log_odds for insult in INSULTS
    )


def test_lexicon_retains_rare_insult_in_long_examples(spark):
    rows = [
        (prose(25_000, seed=i, vocabulary=200) + " zarf" * (i < 3), True)
        for i in range(80)
    ]
    examples_df = make_df(spark, rows, "text string, toxic boolean")
    class_sizes = toxicity._ClassSizes(
        toxic_texts=80, clean_texts=720, toxic_words=2_000_003, clean_words=18_000_000
    )
    (log_odds, _, _), _ = toxicity._build_lexicons(
        toxicity._significant_tokens(examples_df, class_sizes).collect(), class_sizes
    )
    assert "zarf" in log_odds


def test_long_words_with_common_prefix_score_differently(spark):
    insult, benign_word = ("z" * 99 + suffix for suffix in "ab")
    rows = [
        (i, f"{prose(30, seed=i)} {benign_word if i % 5 else insult}")
        for i in range(200)
    ]
    fitted_model = toxicity.fit(
        documents(spark, rows),
        make_df(spark, [(i, int(i % 5 == 0)) for i in range(200)], LABELS_SCHEMA),
    )
    assert sort_rows(
        fitted_model.keep_clean(
            documents(spark, enumerate([insult, benign_word]))
        ).select("text")
    ) == [(benign_word,)]


def test_lexicon_size_is_bounded_when_toxic_vocabulary_grows_with_labels(
    spark, monkeypatch
):
    sample_sizes = []
    original_examples = toxicity._examples
    monkeypatch.setattr(
        toxicity,
        "_examples",
        lambda *dfs: sample_sizes.append(dfs[1].count()) or original_examples(*dfs),
    )
    # Each group of four toxic texts shares 20 unique words, which would yield 2,000 significant tokens.
    slang_by_id = {
        i: "".join(f" {i // 20}x{word}" for word in range(20))
        for i in range(0, 2000, 5)
    }
    docs_df = documents(
        spark,
        [(i, make_synthetic_text(i) + slang_by_id.get(i, "")) for i in range(2000)],
    )
    labels_df = make_df(
        spark, [(i, int(i in slang_by_id)) for i in range(2000)], LABELS_SCHEMA
    )
    fitted_model = toxicity.fit(docs_df, labels_df, max_examples=1200, max_tokens=500)
    assert len(fitted_model.log_odds) <= 500 and sample_sizes == pytest.approx(
        [1600, 800], rel=0.1
    )
    clean_ids = {row.doc_id for row in fitted_model.keep_clean(docs_df).collect()}
    assert clean_ids.isdisjoint(slang_by_id) and len(clean_ids) > 0.99 * 1600


def test_edge_case_documents_pass_filter_unchanged(spark, model):
    clean_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert sort_rows(
        model.keep_clean(
            clean_df.union(documents(spark, [(1, make_synthetic_text(10))]))
        )
    ) == sort_rows(clean_df)
    assert all(
        0 <= row.score < 0.5 and not row.passages
        for row in model.score(clean_df).collect()
    )


def test_model_without_training_examples_flags_no_documents(spark):
    untrained_model = toxicity.fit(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.score(documents(spark, [])).count() == 0
    assert (
        untrained_model.keep_clean(
            documents(spark, [(1, make_synthetic_text(0))])
        ).count()
        == 1
    )


def test_job_has_high_precision_and_recall_on_holdout(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    scored_rows = (
        jobs.toxicity_scores(spark, get_sample_dir("sf0.1")).drop("passages").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.9 * (
        true_positives + pairs.count((0, 1))
    ) and true_positives > 0.9 * (true_positives + pairs.count((1, 0)))
