"""Identify languages with a small convolutional network over UTF-8 bytes.

The network embeds the bytes of a fixed-length window, applies convolution filters of several
widths, max-pools each filter's activations, and classifies the result with a softmax. It is trained
in NumPy on a bounded sample. Executors then run batched inference on every window of every text.

The softmax has an extra "unknown" class, trained on synthetic foreign text and noise.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, unique_column_name
from tillbook.llm.documents import (
    stratified_sample,
    chunk_slices,
    iter_chunks,
    sanitized_text,
)
from tillbook.llm.foreign_text import generate_foreign_texts

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

# This byte never occurs in UTF-8.
_PADDING = 0xFF
_WIDEST = max(FILTER_WIDTHS)
_TRAINING_BATCH = 64
_FOREIGN_BATCH = 24
_FOREIGN_TEXTS = 7000
_SCORING_BATCH = 32
_LEARNING_RATE = 0.02
# Higher code points are clipped to the last entry, which is an ideograph.
_IS_LETTER = np.char.isalpha(np.arange(0x20001, dtype=np.uint32).view("U1"))


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN classifier. All filters share one matrix, with narrower filters zero-padded."""

    languages: Sequence[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window: one per language, then the unknown class."""
        pooled = np.empty((len(windows), self.filters.shape[1]), np.float32)
        for start in range(0, len(windows), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            self.convolve(_extract_frames(windows[batch])).max(
                axis=0, out=pooled[batch]
            )
        return self.classify(pooled)[1]

    def convolve(self, frames: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (position, window, filter)."""
        embedded = self.embedding.take(frames, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*frames.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and the softmax class probabilities."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    windows_per_document: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Samples up to ``max_documents`` documents, roughly balanced across languages, and up to
    ``windows_per_document`` random windows from each. Only those windows are collected to the
    driver. Rows that share an id count as one document. Rows with a null id, a null language or no
    letters are ignored.
    """
    sample = _sample_windows(docs, max_documents, windows_per_document, seed)
    sample = sample.toArrow().sort_by([("lang", "ascending"), ("window", "ascending")])
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    windows, _ = _split_into_windows(sample["window"].to_pylist())
    return _train(
        windows, labels, languages.tolist(), steps if len(labels) else 0, seed
    )


def identify_language(model: LanguageModel) -> Column:
    """Predict the language of the ``text`` column as a ``lang, score`` struct.

    The score is the language's mean probability over all windows, weighted by letter count, so a
    text that is half English scores about 0.5. A text in an unseen language gets the closest known
    one, with a score near 0. Ties go to the first language in code point order. Texts that are null
    or have no letters get ``und`` with score 0, as do all texts if the model had no training data.
    """

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = []
        for chunk in chunk_slices(texts):
            predictions += _predict_languages(
                model, texts[chunk].cast(pa.large_binary()).to_pylist()
            )
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    return predict_language(_text_with_letters())


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are filtered on their text alone and returned unchanged, including duplicates and rows with
    null ids. If the model had no training data, only texts that are null or have no letters are
    dropped.
    """
    if not model.languages:
        return docs.filter(_text_with_letters() != "")
    prediction_col = unique_column_name(docs, "language")
    lang = F.col(prediction_col)["lang"]
    score = F.col(prediction_col)["score"]
    is_allowed = lang != UNDETERMINED if languages is None else lang.isin(*languages)
    scored = docs.withColumn(prediction_col, identify_language(model))
    return scored.filter(is_allowed & (score >= min_score)).drop(prediction_col)


def _text_with_letters() -> Column:
    """Return the sanitized text, or an empty string if it has no letters."""
    return F.when(F.col("text").rlike(r"\p{L}"), sanitized_text()).otherwise("")


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded rows of ``WINDOW_BYTES`` bytes, and return each row's text index too."""
    counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padding = bytes([_PADDING])
    padded = b"".join(
        text.ljust(n * WINDOW_BYTES, padding) for text, n in zip(texts, counts)
    )
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
    return windows, np.repeat(np.arange(len(texts)), counts)


def _extract_frames(windows: np.ndarray) -> np.ndarray:
    """Return the bytes in the widest filter's receptive field, indexed by position and window."""
    padded = np.full((WINDOW_BYTES + _WIDEST - 1, len(windows)), _PADDING, np.intp)
    padded[:WINDOW_BYTES] = windows.T
    return sliding_window_view(padded, _WIDEST, axis=0)


def _letter_counts(windows: np.ndarray) -> np.ndarray:
    """Count the letters that start in each window. The windows must cover complete texts."""
    ascii_counts = ((windows | 0x20) - ord("a") < 26).sum(axis=1)
    raw = windows.ravel()
    non_ascii_offsets = np.flatnonzero((raw >= 0x80) & (raw != _PADDING))
    code_points = np.frombuffer(
        raw[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), np.int32
    )
    letter_offsets = non_ascii_offsets[raw[non_ascii_offsets] >= 0xC0][
        _IS_LETTER.take(code_points, mode="clip")
    ]
    return ascii_counts + np.bincount(
        letter_offsets // WINDOW_BYTES, minlength=len(windows)
    )


def _predict_languages(
    model: LanguageModel, texts: Sequence[bytes]
) -> list[tuple[str, float]]:
    scores = np.zeros((len(texts), len(model.languages) + 1))
    if model.languages:
        windows, text_indices = _split_into_windows(texts)
        # Python and the JVM may disagree on what is a letter, so give every window a nonzero weight.
        weights = _letter_counts(windows)[:, None] + 1e-9
        np.add.at(scores, text_indices, model.probabilities(windows) * weights)
    return [
        (
            (model.languages[lang_scores.argmax()], lang_scores.max() / total)
            if total
            else (UNDETERMINED, 0.0)
        )
        for lang_scores, total in zip(scores[:, :-1], scores.sum(axis=1))
    ]


def _sample_windows(
    docs: DataFrame, max_documents: int, windows_per_document: int, seed: int
) -> DataFrame:
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    ids = labelled.drop("text")
    ids = lookup_join(ids, ids.groupBy("lang").count(), ["lang"], spread_by=["doc_id"])
    sampled_ids = stratified_sample(ids, max_documents, F.col("count"), seed).select(
        "doc_id"
    )
    doc_seed = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"draw": pa.int64(), "lang": pa.string(), "window": pa.binary()}
        )
        for chunk in iter_chunks(batches):
            records = []
            for row in chunk.to_pylist():
                windows, _ = _split_into_windows([row["text"].encode()])
                windows = windows[_letter_counts(windows) > 0]
                sample = np.random.default_rng(row["draw"]).permutation(windows)[
                    :windows_per_document
                ]
                records += [{**row, "window": window.tobytes()} for window in sample]
            yield pa.RecordBatch.from_pylist(records, schema)

    by_document = Window.partitionBy("draw").orderBy(F.xxhash64("lang", "window"))
    return (
        labelled.join(F.broadcast(sampled_ids), "doc_id", "semi")
        .select("lang", doc_seed.alias("draw"), _text_with_letters().alias("text"))
        .mapInArrow(sample_partition, "draw long, lang string, window binary")
        .withColumn("place", F.row_number().over(by_document))
        .filter(F.col("place") <= windows_per_document)
        .select("lang", "window")
        .distinct()
    )


def _train(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int, seed: int
) -> LanguageModel:
    """Minimise cross-entropy with Adam, truncating about half the windows to simulate short texts."""
    rng = np.random.default_rng(seed)
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = np.repeat(np.arange(_WIDEST), EMBEDDING_SIZE)[:, None] < widths
    parameters = [
        initial.astype(np.float32)
        for initial in (
            rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            np.zeros(len(widths)),
            rng.normal(0, 0.1, (len(widths), len(languages) + 1)),
            np.zeros(len(languages) + 1),
        )
    ]
    model = LanguageModel(languages, *parameters)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    n_labelled = len(windows)
    if steps:
        windows = np.vstack([windows, _generate_foreign_windows(windows, rng)])
        labels = np.pad(
            labels, (0, len(windows) - n_labelled), constant_values=len(languages)
        )
    for step in range(1, steps + 1):
        foreign_indices = rng.integers(n_labelled, len(windows), _FOREIGN_BATCH)
        batch = np.append(
            rng.integers(n_labelled, size=_TRAINING_BATCH), foreign_indices
        )
        lengths = rng.integers(4, 2 * WINDOW_BYTES, (len(batch), 1))
        truncated = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[batch], _PADDING
        )
        gradients = _compute_gradients(model, truncated, labels[batch])
        gradients[1] *= filter_mask
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _generate_foreign_windows(
    training_windows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    sample = rng.permutation(training_windows)[:_FOREIGN_TEXTS]
    texts = [window.tobytes().decode(errors="ignore") for window in sample]
    foreign_texts = generate_foreign_texts(texts, _FOREIGN_TEXTS, rng)
    return _split_into_windows(
        [text.encode()[:WINDOW_BYTES] for text in foreign_texts]
    )[0]


def _compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return gradients of the mean loss in model field order. Only max-pooled positions contribute."""
    frames = _extract_frames(windows)
    activations = model.convolve(frames)
    features, probabilities = model.classify(activations.max(axis=0))
    grad_logits = (probabilities - np.eye(len(model.output_bias))[labels]) / len(labels)
    grad_features = (grad_logits @ model.output.T) * (features > 0)

    argmax_frames = frames[activations.argmax(axis=0), np.arange(len(windows))[:, None]]
    embedded = model.embedding[argmax_frames].reshape(*grad_features.shape, -1)
    embedding_indices = argmax_frames[..., None] * EMBEDDING_SIZE + np.arange(
        EMBEDDING_SIZE
    )
    grad_embedded = grad_features[:, :, None] * model.filters.T
    return [
        np.bincount(
            embedding_indices.ravel(), grad_embedded.ravel(), model.embedding.size
        ).reshape(256, -1),
        np.einsum("wf,wfi->if", grad_features, embedded),
        grad_features.sum(axis=0),
        features.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
