import math
import random

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm.pseudo_likelihood import MaskedModel, TrainingConfig
from barflow.llm.words import ALPHANUMERIC_TABLE, Words
from tests.llm.support import EDGE_CASE_ROWS, documents


def generate_sentences(rng: random.Random, n_sentences: int) -> str:
    """Generate three-word sentences whose middle word is determined by both neighbours, but by neither alone."""
    pairs = ((rng.randrange(4), rng.randrange(4)) for _ in range(n_sentences))
    return " ".join(
        f"left{left} sum{left + right} right{right}." for left, right in pairs
    )


@pytest.fixture(scope="module")
def model(spark) -> MaskedModel:
    rng = random.Random(9)
    rows = [
        (doc_id, f"{generate_sentences(rng, 100)} once{doc_id}")
        for doc_id in range(400)
    ]
    return MaskedModel.fit(
        documents(spark, rows), TrainingConfig(mask_rate=0.8, windows_per_shard=20_000)
    )


def score_tokens(model: MaskedModel, text: str) -> np.ndarray:
    return model.log_probabilities(Words.of(pa.array([text]), ALPHANUMERIC_TABLE))


def score_documents(spark, model: MaskedModel, texts: list[str | None]) -> list:
    return (
        model.score(documents(spark, list(enumerate(texts))).coalesce(1))
        .orderBy("doc_id")
        .drop("doc_id")
        .collect()
    )


def test_predicts_held_out_words_from_bidirectional_context(model):
    scores = score_tokens(model, generate_sentences(random.Random(10), 200))
    # With context from only one side, the best achievable probability is 0.25.
    assert scores[1::3].mean() > math.log(0.8)


def test_word_probabilities_sum_to_one(model):
    vocab = [
        f"{prefix}{n}"
        for prefix, count in (("left", 4), ("sum", 7), ("right", 4))
        for n in range(count)
    ]
    probs = [
        math.exp(score_tokens(model, f"right0 left1 {word} right2 left3")[2])
        for word in [*vocab, "once7"]
    ]
    assert model.n_rare == 400
    assert sum(probs[:-1]) + 400 * probs[-1] == pytest.approx(1, abs=1e-4)


def test_document_score_is_sum_of_token_scores_regardless_of_adjacent_rows(
    spark, model
):
    text = generate_sentences(random.Random(11), 30)
    rows = [
        (1, text),
        (2, " ".join(random.Random(0).sample(text.split(), 90))),
        *EDGE_CASE_ROWS,
    ]
    scores = score_documents(spark, model, [text for _, text in rows])
    assert [score.log_likelihood for score in scores] == pytest.approx(
        [score_tokens(model, t or "").sum() for _, t in rows], rel=1e-4
    )
    assert scores[1].pseudo_perplexity > 5 * scores[0].pseudo_perplexity
    assert scores[2:5] == [(0, 0.0, None)] * 3 and scores[5].n_tokens == 60_000


def test_out_of_vocabulary_probability_is_proportional_to_word_count(spark):
    frequent_text = " ".join(f"w{i}" for i in range(TrainingConfig().n_words))
    rows = [(doc_id, frequent_text) for doc_id in range(6)] + [
        (6, "often " * 5 + "twice twice once")
    ]
    model = MaskedModel.fit(documents(spark, rows))
    # The last word is synthetic gibberish that does not occur in the corpus.
    often, twice, once, unseen = (
        score.log_likelihood
        for score in score_documents(spark, model, ["often", "twice", "once", "xqzzkj"])
    )
    assert often > twice > unseen
    assert [often - once, twice - once] == pytest.approx(
        [math.log(5), math.log(2)], abs=1e-4
    )

    single_words = Words.of(pa.array(frequent_text.split()), ALPHANUMERIC_TABLE)
    assert np.exp(
        [*model.log_probabilities(single_words), often, twice, once]
    ).sum() == pytest.approx(1, abs=1e-4)

    # Every occurrence counts, and rows with a duplicate or null id are scored independently.
    text = "often w1 twice often"
    scored_rows = model.score(
        documents(spark, [(1, text), (1, text), (None, text)])
    ).collect()
    expected = score_tokens(model, text).sum() + math.log(5 * 2 * 5)
    assert [row.log_likelihood for row in scored_rows] == pytest.approx(
        [expected] * 3, rel=1e-4
    )


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS],
    ids=["no rows", "no words", "odd rows"],
)
def test_scores_are_finite_for_edge_case_corpora(spark, rows):
    model = MaskedModel.fit(documents(spark, rows))
    assert model.score(documents(spark, rows)).count() == len(rows)
    assert np.isfinite(score_tokens(model, "a repeated row of news")).all()


def test_out_of_vocabulary_words_serve_as_context_and_prediction_targets(spark):
    rng = random.Random(13)
    phrases = ["the salt pepper", "the bread butter"]
    rare = " ".join(f"rare{i}" for i in range(100))
    rows = [
        (doc_id, " ".join(rng.choices(phrases, k=100))) for doc_id in range(100)
    ] + [(100, rare), (101, rare)]
    model = MaskedModel.fit(
        documents(spark, rows),
        TrainingConfig(n_words=1, words_per_class=1, mask_rate=0.8),
    )
    assert (len(model.vocabulary), len(model.class_counts)) == (1, 105)
    for context, target, distractor in [
        ("salt", "pepper", "butter"),
        ("bread", "butter", "pepper"),
    ]:
        likely, unlikely = (
            score_tokens(model, f"the {context} {word} the")[2]
            for word in (target, distractor)
        )
        assert likely > unlikely + math.log(20)


def test_scores_match_reference_forward_pass(spark, model):
    text = f"{generate_sentences(random.Random(14), 4)} once3 unseen"
    n_classes = len(model.class_counts)
    embeddings, hidden, group_weights, word_weights = model.network._layers(
        model.network.weights.astype(float)
    )
    word_to_id = {
        word: n_classes + index for index, word in enumerate(model.vocabulary)
    }
    ids = [
        word_to_id.get(word, word % n_classes)
        for word in Words.of(pa.array([text]), ALPHANUMERIC_TABLE).hashes
    ]
    padded = [model.network.edge] * 2 + ids + [model.network.edge] * 2
    expected = 0.0
    for i, token_id in enumerate(ids):
        context = embeddings[padded[i : i + 2] + padded[i + 3 : i + 5]]
        state = np.append(np.tanh(np.append(context, 1) @ hidden), 1)
        group, index = divmod(token_id, model.network.n_groups)
        for odds, target in (
            (np.exp(state @ group_weights), group),
            (np.exp(state @ word_weights[group]), index),
        ):
            expected += math.log(odds[target] / odds.sum())
        expected -= (
            math.log(model.class_counts[token_id]) if token_id < n_classes else 0
        )
    assert score_documents(spark, model, [text])[0].log_likelihood == pytest.approx(
        expected, rel=1e-4
    )
