"""Tests for deobfuscation and held-out toxicity accuracy. The insults and their obfuscations are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import deobfuscation, queries
from tapehouse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import column, make_df, rows
from tests.compare import run_sql
from tests.llm.corpus import make_documents_df, generate_text

INSULTS = ["idiot", "loser", "stupid", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT!": "idiot!",
    "id*ot": "idiot",
    "id​iot": "idiot",
    "l o s e r": "loser",
    "l.0.$.3.r": "loser",
    "stuuuuupid": "stupid",
    "stuppid": "stupid",
    "stu-pid": "stupid",
    "f00000l": "fool",
}


def make_labels_df(spark, records):
    return make_df(spark, "doc_id long, toxic int", records)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(i, 20)} {INSULTS[i // 5 % 4] if i % 5 == 0 else 'friend'} {generate_text(-i, 20)}"
        for i in range(600)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(500)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
        (600, 0),
    ]
    return fit_toxicity(
        make_documents_df(spark, [*texts, None]), make_labels_df(spark, labels)
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    plain_texts = ["friend, 2024: 15 + 7", generate_text("other", 200), ""]
    texts = (
        [f"my {obfuscated} friend" for obfuscated in OBFUSCATIONS]
        + plain_texts
        + [None]
    )
    expected = (
        [f"my {word} friend" for word in OBFUSCATIONS.values()] + plain_texts + [""]
    )
    assert model.characters.restore(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("span", [b"1d10t", b"f 0 0 l", b"b4-d4", b"lo$$er", b"x7"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def compute_path_cost(path: tuple) -> float:
        text = b"   " + b"".join(candidate for candidate, _ in path)
        symbols = np.frombuffer(text.translate(deobfuscation._BYTE_TO_SYMBOL), np.uint8)
        ngram_indices = deobfuscation._ngram_indices(
            *(np.roll(symbols, lag) for lag in range(4))
        )
        return model.characters.costs[ngram_indices].sum() + sum(
            penalty for _, penalty in path
        )

    best_path = min(product(*deobfuscation._build_lattice(span)), key=compute_path_cost)
    assert model.characters.decode(span) + b" " == b"".join(
        candidate for candidate, _ in best_path
    )


def test_obfuscated_insults_score_as_toxic_regardless_of_text_length(model):
    toxic_texts = [
        f"{generate_text(word, 30)} {word}" for word in [*INSULTS, *OBFUSCATIONS]
    ] + [f"{generate_text(1, 150_000)} l0ser"]
    clean_texts = [generate_text(("clean", i), 60) for i in range(50)] + [
        "a" * 100_000,
        "b " * 5_000,
        "",
        None,
    ]
    assert min(model.scores(pa.array(toxic_texts)).to_pylist()) > 0.9
    assert max(model.scores(pa.array(clean_texts)).to_pylist()) < 0.5


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    records = [
        (1, "hello friend", "a"),
        (1, "hello friend", "a"),
        (2, None, None),
        (None, "you 1diot", "b"),
    ]
    input_df = make_df(spark, "doc_id long, text string, toxicity string", records)
    assert rows(drop_toxic(input_df, model)) == records[:3]
    assert [
        round(score) for score in column(score_toxicity(input_df, model), "toxicity")
    ] == [0, 0, 0, 1]
    assert rows(score_toxicity(input_df.limit(0), model)) == []


@pytest.mark.parametrize(
    "texts, known", [([], []), (["idiot", "fool"], [(0, 0), (1, 0)])]
)
def test_scores_are_zero_without_toxic_training_examples(spark, texts, known):
    fitted_model = fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, known),
        TrainingConfig(max_examples=1),
    )
    assert fitted_model.scores(pa.array(["idiot", "1d10t", None])).to_pylist() == [
        0,
        0,
        0,
    ]


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = dict(
        zip(
            *run_sql(sample_dir, "SELECT doc_id, toxic FROM labels")
            .to_pydict()
            .values()
        )
    )
    scored_rows = rows(queries.toxicity_scores(spark, sample_dir))
    held_out = [
        (labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in labels
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored_rows
    )
    assert np.mean([label == predicted for label, predicted in held_out]) >= 0.93
    assert np.mean([predicted for label, predicted in held_out if label]) >= 0.5
