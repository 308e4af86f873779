"""Find toxic passages as maximum-scoring segments, and score documents by them.

1. Each word is scored by its log-odds between toxic and clean documents under a Dirichlet prior.
   Individually uninformative words are pooled by stem; the rest share a small negative score.
2. One linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999).
3. In clean text the top segment score follows an extreme-value distribution (Karlin and Altschul,
   1990). Fitted to clean examples, it gives each segment a p-value adjusted for text length.
4. A document's evidence is the sum of its segments' ``-log p``. A logistic regression, also fitted
   to the examples, converts that into the probability that the document is toxic.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.scratch import materialize, scratch_scope
from tillbook.llm.arrays import find_sorted, random_odd_multipliers
from tillbook.llm.documents import (
    stratified_sample,
    iter_chunks,
    text_hash,
    sanitized_text,
)
from tillbook.llm.words import STEM_MASK, split_words, word_spans

PRIOR_OCCURRENCES = 1.0
MIN_ODDS = 8.0
MIN_EXAMPLES = 3

_SHINGLE_MULTIPLIERS = random_odd_multipliers(np.random.default_rng(1), 5)
_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted ids of informative words and stems, with counts as (clean, toxic) pairs."""

    terms: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def find(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's lexicon index, falling back to its stem's, or -1 if neither exists."""
        indices = find_sorted(self.terms, word_ids)
        return np.where(
            indices >= 0, indices, find_sorted(self.terms, word_ids & STEM_MASK)
        )

    def log_odds(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed log-odds. The prior is split by class size, so zero counts score 0."""
        class_priors = (self.totals + 1) / (self.totals + 1).sum()
        log_rates = np.log(counts / class_priors + PRIOR_OCCURRENCES)
        return log_rates[..., 1] - log_rates[..., 0]

    @property
    def background(self) -> float:
        """The score of out-of-vocabulary words."""
        return min(float(self.log_odds(self.totals - self.counts.sum(axis=0))), 0.0)


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text.

    In ``n`` words, ``n * exp(log_rate - decay * s)`` segments are expected to score at least ``s``.
    """

    log_rate: float
    decay: float

    def p_value(self, score: Column) -> Column:
        expected = F.col("n_words") * F.exp(self.log_rate - self.decay * score)
        return F.greatest(-F.expm1(-expected), F.lit(1e-300))

    def strength(self) -> Column:
        """Return a document's evidence, the sum of its segments' ``-log p``, on a log scale."""
        return F.log1p(
            F.aggregate(
                "segments",
                F.lit(0.0),
                lambda acc, seg: acc - F.log(self.p_value(seg["score"])),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


class Segment(NamedTuple):
    """The scores from index ``first`` to ``last``, with the cumulative sum before and after."""

    first: int
    last: int
    low: float
    high: float
    lower_neighbour: int


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 2_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id, toxic``) marks as 0 or 1.

    At most ``max_examples`` labels are sampled. The lexicon holds every informative term in the
    sample. Because it is sent to every task, exceeding ``max_terms`` raises ``ValueError``.

    Duplicate and near-duplicate examples count once, as do repeated words within an example. Null
    ids and labels are ignored, conflicting labels resolve to toxic, and multiple texts with the
    same id are reduced to one, chosen by hash. Unless both classes are present, the lexicon is
    empty and all texts get the same score.
    """
    is_toxic = (F.col("toxic").cast("int") > 0).cast("int")
    labels = labels.select("doc_id", is_toxic.alias("toxic")).dropna()
    unique_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = stratified_sample(unique_labels, max_examples, F.lit(labels.count()), seed)
    with scratch_scope(docs.sparkSession):
        examples = _deduplicate_examples(docs, sample)
        lexicon = _fit_lexicon(examples, max_terms)
        scanned = materialize(_scan_documents(examples, lexicon, leave_out=True))
        null_dist = _fit_null_distribution(scanned.filter(F.col("toxic") == 0))
        return ToxicityModel(lexicon, null_dist, *_fit_logistic(scanned, null_dist))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return ``doc_id, score, passages`` for every row, including null and duplicate ids.

    ``passages`` lists, in order, ``start, end, score, p_value`` of every maximal segment with a
    p-value up to ``significance``. Offsets are zero-based code points, and the end is exclusive.
    Segments are never extended by a zero-sum span, so ties favour the shorter segments. A null or
    empty text gets no passages and the minimum score. Empty input returns no rows.
    """
    scanned = _scan_documents(
        docs.select("doc_id", sanitized_text().alias("text")), model.lexicon
    )
    logit = model.intercept + model.slope * model.chance.strength()
    with_p_values = F.transform(
        "segments",
        lambda seg: seg.withField("p_value", model.chance.p_value(seg["score"])),
    )
    return scanned.select(
        "doc_id",
        (1 / (1 + F.exp(-logit))).alias("score"),
        F.filter(with_p_values, lambda seg: seg["p_value"] <= significance).alias(
            "passages"
        ),
    )


def find_maximal_segments(
    lows: Sequence[float], highs: Sequence[float]
) -> list[Segment]:
    """Return all maximal segments, given the cumulative sum before and after each positive score.

    Each segment points to the nearest one on its left with a smaller ``low``, so no search
    traverses a segment twice and the scan takes linear time.
    """
    segments: list[Segment] = []
    for last, (low, high) in enumerate(zip(lows, highs)):
        first, left = last, len(segments) - 1
        while True:
            while left >= 0 and segments[left].low >= low:
                left = segments[left].lower_neighbour
            if left < 0 or segments[left].high >= high:
                break
            to_merge = segments[left]
            del segments[left:]
            first = to_merge.first
            low = to_merge.low
            left = to_merge.lower_neighbour
        segments.append(Segment(first, last, low, high, left))
    return segments


def _deduplicate_examples(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return ``toxic, text`` for one sampled document per label and MinHash (``family``).

    Without this, every word of a heavily duplicated toxic page would look toxic. Both broadcasts
    are bounded by the sample size.
    """

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"].to_pylist())
            minhashes = [
                (
                    np.convolve(words.of(i), _SHINGLE_MULTIPLIERS, "valid").min()
                    if count
                    else 0
                )
                for i, count in enumerate(words.counts)
            ]
            yield chunk.append_column("family", pa.array(minhashes, pa.int64()))

    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.withColumns(
        {"text": sanitized_text(), "text_hash": text_hash()}
    )
    schema = f"{examples.schema.toDDL()}, family long"
    examples = examples.mapInArrow(add_minhash, schema)
    examples = materialize(examples.withColumn("row", F.monotonically_increasing_id()))
    representatives = (
        examples.groupBy("doc_id", "toxic")
        .agg(F.min(F.struct("family", "text_hash", "row")).alias("own"))
        .groupBy("own.family", "toxic")
        .agg(F.min_by("own.row", "doc_id").alias("row"))
    )
    return examples.join(F.broadcast(representatives), "row", "semi").select(
        "toxic", "text"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"].to_pylist())
        unique_ids = [np.unique_counts(words.of(i)).values for i in range(len(chunk))]
        labels = np.repeat(chunk["toxic"].to_numpy(), [len(ids) for ids in unique_ids])
        terms, term_idx = np.unique(np.concatenate(unique_ids), return_inverse=True)
        clean, toxic = (
            np.bincount(term_idx[labels == y], minlength=len(terms)) for y in (0, 1)
        )
        yield pa.record_batch({"term": terms, "clean": clean, "toxic": toxic})


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select strongly toxic terms that remain significant after multiple-testing correction."""
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("clean", "toxic")
    ]
    partial_counts = examples.mapInArrow(
        _count_words, "term long, clean long, toxic long"
    )
    word_counts = materialize(partial_counts.groupBy("term").agg(*sums))
    clean, toxic = F.col("clean"), F.col("toxic")
    is_tested = toxic >= MIN_EXAMPLES
    *totals, n_tested = word_counts.agg(*sums, F.count_if(is_tested)).first()

    toxic_prior = (totals[1] + 1) / (sum(totals) + 2)
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / ((clean + toxic) * prior))
        ).otherwise(0.0)
        for observed, prior in ((clean, 1 - toxic_prior), (toxic, toxic_prior))
    )
    meets_min_odds = toxic / toxic_prior >= MIN_ODDS * clean / (1 - toxic_prior)
    is_informative = (
        is_tested & meets_min_odds & (log_likelihood_ratio >= math.log(n_tested + 2))
    )
    stem = F.col("term").bitwiseAND(STEM_MASK).alias("term")
    stem_counts = word_counts.filter(~is_informative).groupBy(stem).agg(*sums)
    terms = word_counts.unionByName(stem_counts).filter(is_informative)
    collected = terms.limit(max_terms + 1).toArrow()
    if len(collected) > max_terms:
        raise ValueError(
            f"over {max_terms} terms are telling: allow more, or take fewer examples"
        )
    term_ids, *counts = (
        column.to_numpy() for column in collected.sort_by("term").columns
    )
    return Lexicon(term_ids, np.column_stack(counts), np.array(totals))


def _scan_documents(
    docs: DataFrame, lexicon: Lexicon, leave_out: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and its maximal ``segments``.

    ``leave_out`` enables leave-one-out scoring, which excludes each example's own term counts.
    """
    background = lexicon.background

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = chunk["text"].to_pylist()
            words = split_words(texts)
            entries = lexicon.find(words.ids)
            segments = [[] for _ in texts]
            for i in np.unique(words.text_at(np.flatnonzero(entries >= 0))):
                doc_entries = entries[words.offsets[i] : words.offsets[i + 1]]
                hits = np.flatnonzero(doc_entries >= 0)
                counts = lexicon.counts[doc_entries[hits]]
                if leave_out:
                    _, unique_idx = np.unique(words.of(i)[hits], return_index=True)
                    _, term_idx = np.unique(doc_entries[hits], return_inverse=True)
                    counts[:, chunk["toxic"][i].as_py()] -= np.bincount(
                        term_idx[unique_idx]
                    )[term_idx]
                segments[i] = _find_text_segments(
                    texts[i], hits, lexicon.log_odds(counts), background
                )
            scanned = chunk.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield scanned.append_column("segments", pa.array(segments, _SEGMENTS_TYPE))

    added_fields = (
        "n_words long, segments array<struct<start:long,end:long,score:double>>"
    )
    return docs.mapInArrow(scan, f"{docs.drop('text').schema.toDDL()}, {added_fields}")


def _find_text_segments(
    text: str, hits: np.ndarray, scores: np.ndarray, background: float
) -> list[tuple]:
    """Return ``(start, end, score)`` for each maximal segment of ``text``.

    Words between lexicon hits all score ``background``, so each gap is applied as one decrement.
    """
    highs = np.cumsum(scores) + background * (hits - np.arange(len(hits)))
    is_positive = scores > 0
    hits, lows, highs = (
        hits[is_positive],
        (highs - scores)[is_positive],
        highs[is_positive],
    )
    starts, ends = word_spans(text)
    return [
        (starts[hits[seg.first]], ends[hits[seg.last]], seg.high - seg.low)
        for seg in find_maximal_segments(lows.tolist(), highs.tolist())
    ]


def _fit_null_distribution(clean_docs: DataFrame) -> NullDistribution:
    """Fit an exponential tail to the clean segments that score above their mean.

    The decay rate is 1 for log-odds of independent words and lower for bursty words, so 1 is both
    the prior, weighted as one segment, and the upper bound.
    """
    scores = clean_docs.select(F.explode("segments.score").alias("score"))
    threshold = scores.agg(F.avg("score")).first()[0] or math.log(MIN_ODDS)
    excess = F.filter(
        F.transform("segments.score", lambda x: x - threshold), lambda x: x >= 0
    )
    n_words, n_peaks, excess_sum = clean_docs.agg(
        F.sum("n_words"),
        F.sum(F.size(excess)),
        F.sum(F.aggregate(excess, F.lit(0.0), lambda acc, x: acc + x)),
    ).first()
    n_words, n_peaks, excess_sum = (
        (value or 0) + 1 for value in (n_words, n_peaks, excess_sum)
    )
    decay = min(n_peaks / excess_sum, 1.0)
    return NullDistribution(
        round(math.log(n_peaks / n_words) + decay * threshold, 6), round(decay, 6)
    )


def _fit_logistic(
    scanned: DataFrame, null_dist: NullDistribution
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method on a histogram, with a weak ridge penalty."""
    histogram = (
        scanned.groupBy(F.round(null_dist.strength(), 2).alias("strength"))
        .agg(F.count("*"), F.sum("toxic"))
        .toArrow()
        .sort_by("strength")
    )
    strength, n_docs, n_toxic = (column.to_numpy() for column in histogram.columns)
    inputs = np.column_stack([np.ones(len(strength)), strength])
    weights, ridge = np.zeros(2), 0.05
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        gradient = inputs.T @ (n_toxic - n_docs * predicted) - ridge * weights
        hessian = (
            inputs.T * n_docs * predicted * (1 - predicted)
        ) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
