"""Parse and checksum formatted conversations to verify that formatting is lossless."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from xml.sax.saxutils import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.distributed.joins import union_by_name
from tillbook.llm.chat import parse_tagged

_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)
_ROWS_PER_BATCH = 4096


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Compute per-conversation digests of ``format_conversations`` output in the tagged template.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text included in the loss. Lengths are in code points.

    SHA-256 is sequential, so the pieces of a long conversation stream through one task in order,
    one at a time. Single-piece conversations are hashed without a shuffle.
    """
    pieces = pieces.withColumn("conv_id", F.col("conv_id").cast("long"))
    is_single_piece = F.col("n_pieces") == 1
    multi_piece = pieces.where(~is_single_piece).repartition("conv_id")
    subsets = pieces.where(is_single_piece), multi_piece.sortWithinPartitions(
        "conv_id", "piece"
    )
    return union_by_name(
        *(
            df.mapInArrow(_digest_batches, from_arrow_schema(_DIGESTS_SCHEMA))
            for df in subsets
        )
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (piece.as_py() for batch in batches for piece in batch.to_struct_array())
    digests = itertools.starmap(
        _digest_conversation, itertools.groupby(pieces, lambda piece: piece["conv_id"])
    )
    while rows := list(itertools.islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_DIGESTS_SCHEMA))
        )


def _digest_conversation(conv_id: int | None, pieces: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for piece in pieces:
        formatted = piece["formatted"]
        formatted_chars += len(formatted)
        rewrites_history |= piece["rewrites_history"]
        for role, text in parse_tagged(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in piece["spans"]:
            if span["loss"]:
                text = unescape(formatted[span["text_start"] : span["text_end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
