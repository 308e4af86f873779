"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Scores are exact integer inner products, computed in float32 by ``residue_products``. Blocks of
anchors scan the materialized rows twice. The first pass finds each anchor's positives. Each
positive defines a score window, and the second pass selects the top negatives within it. The upper
bound excludes likely false negatives, and the lower bound excludes uninformative easy negatives.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.scratch import materialize, materialize_result
from tillbook.llm.arrays import expand_group_indices
from tillbook.llm.residue_products import Residues
from tillbook.llm.vector_stripes import (
    HIGHEST,
    LOWEST,
    Bands,
    Stripes,
    Tiling,
    as_matrix,
    check_score_overflow,
    quantize_embedding,
    select_valid_vectors,
)

_MATCHES_SCHEMA = "anchor_id long, window long, vec_id long, score long"
_ANCHORS_PER_BATCH = 128
_ROWS_PER_BATCH = 1024


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    steps: int = 256,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return the top hard negatives for each anchor-positive pair.

    Output columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs require ``vec_id, embedding, label``; other columns are ignored. Components are
    quantized to ``floor(steps * x)``, and shorter vectors are zero-padded. Positives are the
    top-scoring rows with the anchor's label, excluding the anchor itself. Negatives are the
    top-scoring rows with a different label within ``window_percent`` of the positive's score
    (inclusive), so a positive that scores below zero has none. Ties are broken by ascending id. If
    fewer rows qualify than requested, all are returned.

    Rows with a null or non-finite id, label, vector or component are dropped. Rows are deduplicated
    by id, keeping the longest vector, then the greatest by components and label. The result is
    empty if either input is empty. Raises an error if a positive's score overflows 64 bits.
    """
    low_pct, high_pct = window_percent
    if min(positives, negatives) < 1 or not 0 <= low_pct < high_pct <= 100:
        raise ValueError(
            "need some positives and negatives, and a window within 0 to 100 percent"
        )

    def mine_triplets() -> DataFrame:
        anchors_df, vectors_df = (
            materialize(select_valid_vectors(df, quantize_embedding(steps), "label"))
            for df in (anchors, rows)
        )
        stripes = Stripes.write(
            vectors_df.drop("length"), anchors_df, ["vec_id"], tiling
        )
        width = stripes.width

        def find_top_k(queries_df: DataFrame, k: int, is_positive: bool) -> DataFrame:
            def scan(block: pa.Table, bands: Bands) -> pa.Table:
                return _select_top_k(block, bands, width, k, is_positive)

            by_score = Window.partitionBy("anchor_id", "window").orderBy(
                F.desc("score"), "vec_id"
            )
            matches_df = stripes.search(queries_df, scan, _MATCHES_SCHEMA)
            rank = F.row_number().over(by_score)
            return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)

        full_range = F.array(_score_window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
        positives_df = materialize(
            find_top_k(
                anchors_df.withColumn("windows", full_range),
                positives,
                is_positive=True,
            )
            .filter(F.col("score") >= 0)
            .select("anchor_id", "vec_id", check_score_overflow("score"))
            .toDF("anchor_id", "positive_id", "positive_score")
        )
        negatives_df = find_top_k(
            materialize(
                _with_score_windows(anchors_df, positives_df, low_pct, high_pct)
            ),
            negatives,
            False,
        )
        negatives_df = negatives_df.toDF(
            "anchor_id", "positive_id", "negative_id", "negative_score", "rank"
        )
        return negatives_df.join(
            positives_df.hint("merge"), ["anchor_id", "positive_id"]
        ).select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )

    return materialize_result(rows.sparkSession, mine_triplets)


def _score_window(window_id: Column, low: Column, high: Column) -> Column:
    fields = {"name": window_id, "low": low, "high": high}
    return F.struct(
        *(value.cast("long").alias(field) for field, value in fields.items())
    )


def _with_score_windows(
    anchors: DataFrame, positives_df: DataFrame, low_pct: int, high_pct: int
) -> DataFrame:
    """Add one score window per positive to each anchor, dropping anchors without positives."""
    score = F.col("positive_score").cast("decimal(19,0)")
    bounds = (
        F.call_function("div", scaled, F.lit(100))
        for scaled in (score * low_pct + 99, score * high_pct)
    )
    windows_df = positives_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(_score_window(F.col("positive_id"), *bounds)).alias("windows")
    )
    return anchors.join(windows_df.hint("merge"), "vec_id")


class _WindowTopK:
    """Running top-k rows per score window for a batch of anchors.

    Rows must arrive in ascending id order. Once a window holds k rows, its lower bound is raised
    above the k-th score, which prunes later ties even when there are many duplicate vectors.
    """

    def __init__(self, anchors: pa.RecordBatch, labels: np.ndarray, width: int, k: int):
        self.ids = anchors["vec_id"].to_numpy()
        self.labels = labels
        self.count = k
        self.residues = Residues(as_matrix(anchors["embedding"], width))
        self.owner, self.slot = expand_group_indices(
            anchors["windows"].value_lengths().to_numpy()
        )
        self.names, low, high = (
            field.to_numpy() for field in anchors["windows"].flatten().flatten()
        )
        shape = (self.slot.max() + 1, len(anchors))
        self.low = np.full(shape, HIGHEST)
        self.high = np.full(shape, LOWEST)
        self.low[self.slot, self.owner], self.high[self.slot, self.owner] = low, high
        self.first_window = np.flatnonzero(self.slot == 0)
        self.kept = np.empty((3, 0), np.int64)

    def offer(
        self, ids: np.ndarray, scores: np.ndarray, is_eligible: np.ndarray
    ) -> None:
        """Prefilter scores by each anchor's overall range, then update each matching window."""
        low = self.low.min(axis=0)[:, None]
        high = self.high.max(axis=0)[:, None]
        in_range = np.flatnonzero((scores >= low) & (scores <= high) & is_eligible)
        (anchor, row), candidate_scores = (
            np.divmod(in_range, len(ids)),
            scores.ravel()[in_range],
        )
        slot, idx = np.nonzero(
            (candidate_scores >= self.low[:, anchor])
            & (candidate_scores <= self.high[:, anchor])
        )
        if len(idx):
            self._admit(
                [
                    self.first_window[anchor[idx]] + slot,
                    ids[row[idx]],
                    candidate_scores[idx],
                ]
            )

    def _admit(self, candidates: list[np.ndarray]) -> None:
        window, vec_id, score = merged = np.hstack([self.kept, candidates])
        order = np.lexsort((vec_id, ~score, window))
        _, rank = expand_group_indices(np.bincount(window))
        self.kept = merged[:, order[rank < self.count]]
        full_windows, _, kth_score = merged[:, order[rank == self.count - 1]]
        self.low[self.slot[full_windows], self.owner[full_windows]] = (
            np.minimum(kth_score, HIGHEST - 1) + 1
        )

    def result(self) -> pa.Table:
        window, vec_id, score = self.kept
        columns = [self.ids[self.owner[window]], self.names[window], vec_id, score]
        return pa.table(columns, names=["anchor_id", "window", "vec_id", "score"])


def _select_top_k(
    block: pa.Table, bands: Bands, width: int, k: int, is_positive: bool
) -> pa.Table:
    """Return the top ``k`` positives or negatives per score window for a block of anchors."""
    block = block.sort_by("label").combine_chunks()
    anchor_labels = block["label"].unique()

    def encode_labels(rows: pa.RecordBatch) -> np.ndarray:
        return pc.index_in(rows["label"], anchor_labels).fill_null(-1).to_numpy()

    selectors = [
        _WindowTopK(anchors, encode_labels(anchors), width, k)
        for anchors in block.to_batches(_ANCHORS_PER_BATCH)
    ]
    score_tile = _score_positives if is_positive else _score_negatives
    for ids, labels, residues in _iter_tiles(bands, encode_labels, width):
        for selector in selectors:
            score_tile(selector, ids, labels, residues)
    return pa.concat_tables(selector.result() for selector in selectors)


def _score_positives(
    anchors: _WindowTopK, ids: np.ndarray, labels: np.ndarray, rows: Residues
) -> None:
    """Score same-label rows. Anchors are sorted by label, so rows outside that range are pruned."""
    if len(
        row_idx := np.flatnonzero(
            (labels >= anchors.labels[0]) & (labels <= anchors.labels[-1])
        )
    ):
        is_eligible = (anchors.labels[:, None] == labels[row_idx]) & (
            anchors.ids[:, None] != ids[row_idx]
        )
        anchors.offer(
            ids[row_idx], anchors.residues.products(rows, row_idx), is_eligible
        )


def _score_negatives(
    anchors: _WindowTopK, ids: np.ndarray, labels: np.ndarray, rows: Residues
) -> None:
    if (is_eligible := anchors.labels[:, None] != labels).any():
        anchors.offer(ids, anchors.residues.products(rows), is_eligible)


def _iter_tiles(
    bands: Bands, encode_labels: Callable[[pa.RecordBatch], np.ndarray], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, Residues]]:
    for band in bands:
        for start in range(0, len(band), _ROWS_PER_BATCH):
            rows = band.slice(start, _ROWS_PER_BATCH)
            matrix = as_matrix(rows["embedding"], width)
            yield rows["vec_id"].to_numpy(), encode_labels(rows), Residues(matrix)
