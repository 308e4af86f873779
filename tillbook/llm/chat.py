"""Format conversations with any chat template and compute the loss mask.

A template is treated as a black-box function from turns to text. It is called on successively
longer prefixes of a conversation, and the output that each call appends is that turn's span. The
turn's text is located by rendering twice more with two different placeholders and diffing.

If an output does not start with the previous one, the template has rewritten history, for example
by stripping the reasoning from earlier answers. This is flagged, and the texts are then located
in the final output instead.
"""

import bisect
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from xml.sax.saxutils import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.running import with_row_number
from tillbook.distributed.scratch import materialize
from tillbook.llm.documents import sanitized_text

CONTEXT_TURNS = 2

_OFFSET_FIELDS = ("start", "end", "text_start", "text_end")
_SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        **dict.fromkeys(_OFFSET_FIELDS, pa.int32()),
        "loss": pa.bool_(),
    }
)
_RENDERING_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Zero-based code point offsets of a turn and its text. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    formatted: str
    spans: list[Span]
    rewrites_history: bool


Template = Callable[[Sequence[Turn]], str]


def tagged_template(turns: Sequence[Turn]) -> str:
    """Render each turn as ``<turn>role<text>text</turn>`` plus a newline, XML-escaping ``&<>``.

    Escaping prevents roles and texts from containing tags, and unescaping restores them exactly.
    """
    return "".join(
        f"<turn>{escape(role)}<text>{escape(text)}</turn>\n" for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of ``tagged_template`` back into turns."""
    return [
        Turn(*map(unescape, turn.removeprefix("<turn>").split("<text>")))
        for turn in formatted.split("</turn>\n")[:-1]
    ]


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_template,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_piece: int | None = None,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows into one row per conversation or piece.

    Returns ``conv_id, piece, n_pieces, formatted, spans, rewrites_history``. ``spans`` contains
    a ``Span`` for every turn, with ``loss`` true if its text is included in the loss.

    By default each conversation is a single piece, and the template receives its full prefixes.
    One task then holds the whole conversation, at a rendering cost of O(length * number of turns).

    Setting ``turns_per_piece`` assumes that the template is local: its output for a turn depends
    only on the first two turns, the previous two turns and the turn's parity, and is never
    rewritten. Longer conversations are then split across tasks into pieces, numbered from 0, that
    concatenate to the full output. The cost is quadratic only within a piece.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows become duplicate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    role = F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role")
    turns = turns.select("conv_id", "turn", role, sanitized_text().alias("text"))
    subsets = (
        [_assign_single_piece(turns)]
        if turns_per_piece is None
        else _split_by_conversation_length(turns, turns_per_piece)
    )

    @F.arrow_udf(from_arrow_type(_RENDERING_TYPE))
    def render(pieces: pa.Array) -> pa.Array:
        renderings = (_render(piece.as_py(), template, loss_roles) for piece in pieces)
        return pa.array(renderings, _RENDERING_TYPE, size=len(pieces))

    pieces = union_by_name(*map(_group_turns, subsets))
    rendered = pieces.withColumn("rendering", render("turns"))
    return rendered.select("conv_id", "piece", "n_pieces", "rendering.*")


def locate_turns(
    template: Template, turns: Sequence[Turn], context: int = 0
) -> Rendering:
    """Render the turns and find their spans, omitting the first ``context`` turns from the result.

    If a turn's text is rendered more than once, its span covers the first to the last occurrence.
    """
    turns = list(turns)
    formatted = template(turns)
    previous = template(turns[:context]) if context else ""
    ends, rewrites_history = [len(previous)], False
    for count in range(context + 1, len(turns) + 1):
        current = template(turns[:count])
        rewrites_history |= not current.startswith(previous)
        ends.append(len(current))
        previous = current

    turn_indices = range(context, len(turns))
    if rewrites_history:
        # Only the text spans are reliable here, so each turn starts where the previous text ends.
        text_spans = [
            _find_text_span(template, turns, index, len(formatted))
            for index in range(len(turns))
        ]
        ends = [0, *(end for _, end in text_spans[:-1]), len(formatted)][context:]
        text_spans = text_spans[context:]
    else:
        text_spans = [
            _find_text_span(template, turns[: n + 1], n, end)
            for n, end in zip(turn_indices, ends[1:])
        ]
    spans = [
        Span(
            turns[index].role,
            *(offset - ends[0] for offset in (start, end, *text_span)),
        )
        for index, start, end, text_span in zip(
            turn_indices, ends, ends[1:], text_spans
        )
    ]
    return Rendering(formatted[ends[0] :], spans, rewrites_history)


def _find_text_span(
    template: Template, turns: list[Turn], index: int, output_length: int
) -> tuple[int, int]:
    """Return the span of a turn's text in the output, or an empty span if the text is unused."""
    output_a, output_b = (
        template(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in "ab"
    )
    if output_a == output_b:
        return output_length, output_length
    start = _common_prefix_length(output_a, output_b)
    return start, max(
        start, output_length - _common_prefix_length(output_a[::-1], output_b[::-1])
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect.bisect(
        range(1, len(left) + 1), False, key=lambda size: left[:size] != right[:size]
    )


def _render(
    piece: list[dict], template: Template, loss_roles: Collection[str]
) -> tuple:
    turns = [Turn(row["role"], row["text"]) for row in piece]
    rendering = locate_turns(
        template, turns, context=sum(row["is_context"] for row in piece)
    )
    spans = [(*span, span.role in loss_roles) for span in rendering.spans]
    return rendering.formatted, spans, rendering.rewrites_history


def _assign_single_piece(turns: DataFrame) -> DataFrame:
    piece_columns = {
        "n_pieces": F.lit(1).cast("long"),
        "piece": F.lit(0),
        "is_context": F.lit(False),
    }
    return turns.withColumns(piece_columns)


def _split_by_conversation_length(
    turns: DataFrame, turns_per_piece: int
) -> list[DataFrame]:
    """Assign turns to pieces, returning single-piece and any multi-piece conversations separately."""
    if turns_per_piece < CONTEXT_TURNS or turns_per_piece % 2:
        raise ValueError(
            "pieces need an even number of turns, so that roles keep alternating"
        )
    piece_counts = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_piece).alias("n_pieces")
    )
    long_conversations = materialize(piece_counts.where(F.col("n_pieces") > 1))

    def join_long_conversations(how: str) -> DataFrame:
        return lookup_join(
            turns,
            long_conversations,
            ["conv_id"],
            how,
            spread_by=["turn"],
            match_nulls=True,
        )

    if long_conversations.isEmpty():
        return [_assign_single_piece(turns)]
    return [
        _assign_single_piece(join_long_conversations("anti")),
        _assign_pieces(join_long_conversations("inner"), turns_per_piece),
    ]


def _assign_pieces(turns: DataFrame, turns_per_piece: int) -> DataFrame:
    """Assign each turn to its piece and replicate it to later pieces that need it as context."""
    order = [F.asc_nulls_last("turn"), "role", "text"]
    position = F.col("number") - 1
    primary_piece = F.floor(position / turns_per_piece)
    last_piece = F.col("n_pieces") - 1
    is_piece_tail = position % turns_per_piece >= turns_per_piece - CONTEXT_TURNS
    end_piece = F.when(position < CONTEXT_TURNS, last_piece).when(
        is_piece_tail, F.least(primary_piece + 1, last_piece)
    )
    return (
        with_row_number(turns, "number", ["conv_id"], order)
        .withColumn(
            "piece",
            F.explode(
                F.sequence(primary_piece, end_piece.otherwise(primary_piece)).cast(
                    "array<int>"
                )
            ),
        )
        .withColumn("is_context", F.col("piece") > primary_piece)
    )


def _group_turns(turns: DataFrame) -> DataFrame:
    turn = F.struct(
        F.col("turn").isNull().alias("is_last"), "turn", "role", "text", "is_context"
    )
    return turns.groupBy("conv_id", "piece", "n_pieces").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
