"""The insults here are nonsense words, made up for the tests."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, random_text, table, words
from tests.support.frames import rows
from tillbook.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tillbook.llm.words import STEM_MASK, split_words

INSULTS = ["blarg", "snorf", "grunk", "zibble"]
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
RARE_WORDS = "quill vexed jumbo"


def best_segments(scores: list[float], offset: int = 0) -> list[tuple[int, int]]:
    """Find maximal segments by brute force: take the top scorer, then recurse on each side."""
    spans = itertools.combinations(range(len(scores) + 1), 2)
    start, end = max(spans, key=lambda span: sum(scores[slice(*span)]), default=(0, 0))
    if sum(scores[start:end]) <= 0:
        return []
    left = best_segments(scores[:start], offset)
    right = best_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end - 1), *right]


def random_toxic_text(rng: random.Random) -> str:
    tokens = words(rng, 80)
    # Every "drivel" variant is unique, so the model can only learn them by pooling counts by stem.
    for insult in [
        *rng.choices(INSULTS, k=2),
        f"drivel{rng.random():.6f}".replace(".", ""),
    ]:
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    examples = [(random_toxic_text(rng), 1) for _ in range(40)]
    examples += [(random_text(rng, 80), 0) for _ in range(300)]
    page = f"{random_toxic_text(rng)} {RARE_WORDS}"
    examples += [(f"{page} {i}", 1) for i in range(40)] + [(page, 1)] * 100
    examples += [(None, 1), ("", 0), ("unlabelled", None)]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)] + [
        (0, 0),
        (None, 1),
    ]
    return fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels))


def test_maximal_segments_match_brute_force():
    rng = np.random.default_rng(0)
    for length in rng.integers(0, 25, 300):
        scores = rng.normal(-0.3, 1, length)
        positive_idx, highs = np.flatnonzero(scores > 0), np.cumsum(scores)
        segments = find_maximal_segments(
            (highs - scores)[positive_idx], highs[positive_idx]
        )
        assert [
            (positive_idx[seg.first], positive_idx[seg.last]) for seg in segments
        ] == best_segments(list(scores))


def test_tied_scores_prefer_shorter_segments():
    # The scores are 2, -2, 2, -1, 1.
    segments = find_maximal_segments(lows=[0, 0, 1], highs=[2, 2, 2])
    assert [(seg.first, seg.last) for seg in segments] == [(0, 0), (1, 1), (2, 2)]


def test_scores_match_brute_force_segment_search(spark, model):
    lexicon, null_model = model.lexicon, model.chance
    counts = dict(zip(lexicon.terms.tolist(), lexicon.counts.tolist()))
    toxic_prior = (lexicon.totals[1] + 1) / (lexicon.totals.sum() + 2)

    def log_odds(word_id: int) -> float:
        if freqs := counts.get(word_id, counts.get(word_id & STEM_MASK)):
            return math.log(
                (freqs[1] / toxic_prior + 1) / (freqs[0] / (1 - toxic_prior) + 1)
            )
        return lexicon.background

    def reference_score(text: str) -> float:
        scores = list(map(log_odds, split_words([text]).ids.tolist()))
        evidence = 0.0
        for first, last in best_segments(scores):
            null_rate = math.exp(
                null_model.log_rate - null_model.decay * sum(scores[first : last + 1])
            )
            evidence -= math.log(-math.expm1(-len(scores) * null_rate))
        return 1 / (1 + math.exp(-model.intercept - model.slope * math.log1p(evidence)))

    rng = random.Random(8)
    texts = [random_toxic_text(rng)[: rng.randint(1, 600)] for _ in range(40)]
    scores = rows(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_lexicon_over_max_terms_raises_instead_of_truncating(spark):
    texts = [f"blarg snorf {n}" if n % 2 else f"ka ri {n}" for n in range(40)]
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(40)])
    with pytest.raises(ValueError, match="over 1 terms"):
        fit_toxicity(documents(spark, enumerate(texts)), labels, max_terms=1)


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(5)
    texts = [
        random_toxic_text(rng) if doc_id < 50 else random_text(rng, 80)
        for doc_id in range(300)
    ]
    scores = rows(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in scores if score >= 0.7] == list(range(50))
    assert all(0 <= score <= 1 for _, score in scores)


def test_locates_every_toxic_passage_in_long_text(spark, model):
    rng = random.Random(6)
    passages = ["BLARG, you snorf ka Grunk", "zibble drivelling grunk blarg"]
    text = f"ß {random_text(rng, 150_000)} {passages[0]} {random_text(rng, 150_000)} {passages[1]}!"
    ((_, score, spans),) = rows(score_toxicity(documents(spark, [(1, text)]), model))
    assert [text[span.start : span.end] for span in spans] == passages
    assert score >= 0.7 and all(span.p_value <= 0.05 for span in spans)


def test_single_toxic_word_scores_lower_in_longer_text(spark, model):
    texts = [
        f"blarg {random_text(random.Random(7), length)}"
        for length in (10, 1000, 100_000)
    ]
    scores = [
        score
        for _, score, _ in rows(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]
    assert scores == sorted(set(scores), reverse=True)


def test_benign_words_from_duplicated_toxic_page_score_same_as_empty_text(spark, model):
    docs = documents(spark, [(None, None), (1, ""), (1, ""), (2, RARE_WORDS)])
    scored = rows(score_toxicity(docs, model))
    assert [row[0] for row in scored] == [None, 1, 1, 2]
    assert all(row[1:] == (scored[0][1], []) for row in scored) and scored[0][1] < 0.1


def test_training_uses_one_text_per_labelled_id(spark):
    docs = documents(spark, [(1, f"blarg {i}") for i in range(50)] + [(2, "ka ri to")])
    model = fit_toxicity(docs, table(spark, LABELS_SCHEMA, [(1, 1), (2, 0)]))
    assert model.lexicon.totals.tolist() == [3, 2]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_without_toxic_examples(spark, labels):
    docs = documents(spark, [(1, "blarg"), (2, "ka ri")])
    model = fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert all(score <= 0.5 for (score,) in rows(score_toxicity(docs, model), "score"))
    assert rows(score_toxicity(documents(spark, []), model)) == []
