"""Exact top-k maximum inner product search with norm-based pruning (Li et al., "FEXIPRO", 2017).

Vectors are scanned in descending norm order, and each query tracks its k-th best score as a
threshold. A query terminates once no remaining vector can reach that threshold, and a task stops
reading once all its queries have terminated. Vectors are also rotated into their SVD basis, which
concentrates most of the inner product in the leading dimensions. These are summed and the rest are
bounded by Cauchy-Schwarz. Only pairs that could still be in the top k are scored in full, using the
original vectors.

The vectors are sorted and written once. Neither input is collected or broadcast.
"""

import math
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.distributed.scratch import materialize, materialize_result
from tillbook.llm.arrays import expand_group_indices, compute_gram_matrix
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

HEAD_ENERGY = 0.85

# Widen bounds by this fraction of the product of the norms so rounding never prunes a tie.
_EPSILON = 1e-9
_MAX_SLAB_SIZE = 512
_ELEMENTS_PER_BATCH = 1 << 18
_QUERIES_PER_BATCH = 2048


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    steps: int | None = None,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both inputs require ``vec_id, embedding``; other columns are ignored. If ``steps`` is set,
    components are quantized to ``floor(steps * x)``. If both inputs are quantized or integer-typed,
    scores are exact integers, and an error is raised if a returned score overflows 64 bits.
    Otherwise scores are doubles. Ties are broken by ascending id.

    Shorter vectors are zero-padded. Rows with a null or non-finite id, vector or component are
    dropped. Rows are deduplicated by id, keeping the longest vector, then the greatest by
    components. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    embedding = (
        quantize_embedding(steps)
        if steps
        else F.col("embedding").cast(f"array<{numeric_type}>")
    )
    is_exact = bool(steps) or numeric_type == "long"

    def search() -> DataFrame:
        queries_df, vectors_df = (
            materialize(select_valid_vectors(df, embedding))
            for df in (queries, vectors)
        )
        stripes = Stripes.write(
            vectors_df, queries_df, [F.desc("length"), "vec_id"], tiling
        )
        width = stripes.width
        gram = compute_gram_matrix(
            vectors_df.select("embedding"), lambda batch: as_matrix(batch, width), width
        )
        scan = _StripeSearch(Rotation.of(gram), k, exclude_own_id, is_exact).scan
        schema = f"query_id long, vec_id long, score {'long' if is_exact else 'double'}"
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            stripes.search(queries_df, scan, schema)
            .withColumn("rank", F.row_number().over(by_score))
            .filter(F.col("rank") <= k)
            .select(
                "query_id",
                "rank",
                "vec_id",
                check_score_overflow("score") if is_exact else "score",
            )
        )

    return materialize_result(vectors.sparkSession, search)


@dataclass(frozen=True)
class Rotation:
    """Right singular vectors ordered by descending singular value, split into a head and a tail."""

    head: np.ndarray
    tail: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray) -> "Rotation":
        """Fit a rotation with the smallest head capturing ``HEAD_ENERGY`` of the squared norms."""
        gram = np.nan_to_num(gram)
        basis, energy, _ = np.linalg.svd(gram / max(gram.max(), 1e-300), hermitian=True)
        head_size = (
            int(np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum())) + 1
        )
        return cls(basis[:, :head_size], basis[:, head_size:])

    def bounding(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return vectors whose inner products are upper bounds on the true scores.

        Each bound is the sum of the partial inner product, residual bound and rounding tolerance.
        """
        residual = np.linalg.norm(vectors @ self.tail, axis=1)
        return np.column_stack(
            [vectors @ self.head, residual, norms * math.sqrt(_EPSILON)]
        )


@dataclass(frozen=True)
class _Side:
    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, rotation: Rotation) -> "_Side":
        vectors = as_matrix(batch["embedding"], len(rotation.head))
        ids = batch["vec_id"].to_numpy()
        norms = batch["length"].to_numpy()
        return cls(ids, vectors, norms, rotation.bounding(vectors, norms))


@dataclass(frozen=True)
class _StripeSearch:
    rotation: Rotation
    k: int
    exclude_own_id: bool
    is_exact: bool

    def scan(self, block: pa.Table, bands: Bands) -> pa.Table:
        """Scan the bands for each query's top ``k``, stopping early once no vector can qualify."""
        batches = block.combine_chunks().to_batches(_QUERIES_PER_BATCH)
        active = selectors = [
            _TopK(self, _Side.of(batch, self.rotation)) for batch in batches
        ]
        for batch in bands:
            band = _Side.of(batch, self.rotation)
            if not (active := [selector for selector in active if selector.meet(band)]):
                break
        return pa.concat_tables(selector.result() for selector in selectors)


class _TopK:
    """Running top-k vectors for a batch of queries. ``floor`` is each query's score threshold."""

    def __init__(self, search: _StripeSearch, queries: _Side):
        self.search, self.queries = search, queries
        self.floor = np.full(len(queries.ids), -math.inf)
        self.query, self.vec_id = np.empty((2, 0), np.int64)
        self.score = np.empty(0, np.int64 if search.is_exact else np.float64)
        # Start with small batches of vectors, since the thresholds rise fastest early in the scan.
        self.slab = min(search.k + 1, _MAX_SLAB_SIZE)

    def meet(self, band: _Side) -> bool:
        """Update the top-k from a band and return whether lower-norm vectors may still qualify."""
        queries, start = self.queries, 0
        while start < len(band.ids):
            max_scores = queries.lengths * band.lengths[start] * (1 + _EPSILON)
            if not len(active := np.flatnonzero(max_scores >= self.floor)):
                return False
            upper_bounds = (
                queries.bounding[active] @ band.bounding[start : start + self.slab].T
            )
            row, column = np.nonzero(~(upper_bounds < self.floor[active, None]))
            self._enter(band, active[row], start + column)
            start, self.slab = start + self.slab, min(2 * self.slab, _MAX_SLAB_SIZE)
        return True

    def result(self) -> pa.Table:
        columns = [self.queries.ids[self.query], self.vec_id, self.score]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def _enter(
        self, band: _Side, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> None:
        score = self._multiply_out(band, query_idx, vector_idx)
        vec_id = band.ids[vector_idx]
        is_eligible = score >= self.floor[query_idx]
        if self.search.exclude_own_id:
            is_eligible &= self.queries.ids[query_idx] != vec_id
        current = (self.query, self.vec_id, self.score)
        candidates = (query_idx, vec_id, score)
        query_idx, vec_id, score = (
            np.append(old, new[is_eligible]) for old, new in zip(current, candidates)
        )

        order = np.lexsort(
            (vec_id, ~score if self.search.is_exact else -score, query_idx)
        )
        _, rank = expand_group_indices(np.bincount(query_idx))
        kth = order[rank == self.search.k - 1]
        top_k = order[rank < self.search.k]
        # A score clamped to the int64 minimum may really be lower, so it can't be a threshold.
        self.floor[query_idx[kth]] = np.where(
            score[kth] == LOWEST, -math.inf, score[kth]
        )
        self.query, self.vec_id, self.score = (
            query_idx[top_k],
            vec_id[top_k],
            score[top_k],
        )

    def _multiply_out(
        self, band: _Side, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        queries = self.queries
        score = np.empty(len(query_idx), self.score.dtype)
        batch_size = _ELEMENTS_PER_BATCH // band.vectors.shape[1] + 1
        exceeds_precision = self.search.is_exact & (
            queries.lengths[query_idx] * band.lengths[vector_idx] > 2.0**52
        )
        safe_pairs = np.flatnonzero(~exceeds_precision)
        for batch in np.split(
            safe_pairs, range(batch_size, len(safe_pairs), batch_size)
        ):
            left = queries.vectors[query_idx[batch]]
            right = band.vectors[vector_idx[batch]]
            score[batch] = np.einsum("ij,ij->i", left, right)
        for pair in np.flatnonzero(exceeds_precision):
            operands = queries.vectors[query_idx[pair]], band.vectors[vector_idx[pair]]
            product = sum(
                map(operator.mul, *(map(int, operand) for operand in operands))
            )
            score[pair] = min(max(product, LOWEST), HIGHEST)
        return score
