"""All conversations here are made up for the tests."""

import hashlib
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support.frames import rows
from tillbook.llm.chat import (
    Turn,
    format_conversations,
    locate_turns,
    parse_tagged,
    tagged_template,
)
from tillbook.llm.chat_digests import digest_conversations
from tillbook.llm.queries import conversation_digests

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
FRAGMENTS = [
    "</turn>\n",
    "<turn>",
    "<text>",
    "&lt;",
    "&amp;",
    "&",
    "\\",
    "a",
    "é",
    "\r",
]
DIALOGUE = [
    Turn("user", "a"),
    Turn("assistant", " [hmm]one "),
    Turn("user", ""),
    Turn("assistant", "[well]two"),
]


def get_span_texts(rendering) -> list[str]:
    return [
        rendering.formatted[span.text_start : span.text_end] for span in rendering.spans
    ]


def conversations(spark, turns):
    return with_conflicting_columns(
        table(spark, TURNS_SCHEMA, turns), "piece", "n_pieces", "number", "turns"
    )


def expected_digest(conv_id, turns: list[Turn]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_hash, loss_hash = (
        hashlib.sha256(value.encode()).hexdigest() for value in (transcript, loss_text)
    )
    return (
        conv_id,
        len(turns),
        turns_hash,
        len(loss_text),
        loss_hash,
        len(tagged_template(turns)),
        False,
    )


def test_tagged_template_prevents_turn_injection():
    rng = random.Random(1)
    for _ in range(300):
        parts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5))) for _ in range(4)]
        turns = [Turn(*parts[:2]), Turn(*parts[2:])]
        assert parse_tagged(tagged_template(turns)) == turns


def test_locates_spans_with_template_prefix_numbering_and_trimming():
    def template(turns):
        lines = (f"{n} {role}: {text.strip()}|" for n, (role, text) in enumerate(turns))
        return "START " + "".join(lines)

    rendering = locate_turns(template, DIALOGUE)
    assert get_span_texts(rendering) == ["a", "[hmm]one", "", "[well]two"]
    assert [rendering.formatted[span.start : span.end] for span in rendering.spans][
        :2
    ] == [
        "START 0 user: a|",
        "1 assistant: [hmm]one|",
    ]
    assert not rendering.rewrites_history


def test_detects_rewrite_and_locates_spans_when_earlier_reasoning_is_dropped():
    def template(turns):
        history = [Turn(role, text.split("]")[-1]) for role, text in turns[:-1]]
        return tagged_template([*history, turns[-1]])

    rendering = locate_turns(template, DIALOGUE)
    assert rendering.rewrites_history
    assert get_span_texts(rendering) == ["a", "one ", "", "[well]two"]


def test_trailing_end_marker_counts_as_history_rewrite():
    rendering = locate_turns(lambda turns: tagged_template(turns) + "END", DIALOGUE)
    assert rendering.rewrites_history
    assert get_span_texts(rendering) == [text for _, text in DIALOGUE]
    assert "".join(
        rendering.formatted[span.start : span.end] for span in rendering.spans
    ).endswith("END")


@pytest.mark.usefixtures("as_if_large")
def test_concatenated_chunks_match_full_rendering(spark):
    def template(turns):
        """Render each turn using the first turn, the previous turn and its index parity."""
        contexts = ["first", *(f"to {role} about {turns[0].text}" for role, _ in turns)]
        lines = (f"{n % 2} {contexts[n]}: {turn.text};" for n, turn in enumerate(turns))
        return "START " + "".join(lines)

    turns = [Turn(("user", "assistant", "tool")[n % 3], f"text {n}") for n in range(29)]
    turns_df = conversations(
        spark, [(1, 10 * n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    chunks = (
        format_conversations(turns_df, template, turns_per_piece=4)
        .orderBy("piece")
        .collect()
    )
    assert [chunk.n_pieces for chunk in chunks] == [8] * 8
    assert "".join(chunk.formatted for chunk in chunks) == template(turns)
    assert [text for chunk in chunks for text in get_span_texts(chunk)] == [
        text for _, text in turns
    ]
    assert [span.loss for chunk in chunks for span in chunk.spans] == [
        n % 3 == 1 for n in range(29)
    ]


@pytest.mark.parametrize("rewrites", [False, True])
def test_renders_long_conversation_from_full_prefixes(spark, rewrites):
    def render_numbered(turns):
        return "".join(f"{n} {role}: {text}\n" for n, (role, text) in enumerate(turns))

    def render_without_prior_reasoning(turns):
        return render_numbered(
            [*((role, text.split("]")[-1]) for role, text in turns[:-1]), turns[-1]]
        )

    template = render_without_prior_reasoning if rewrites else render_numbered
    turns = [Turn(("user", "assistant")[n % 2], f"[hmm]text {n}") for n in range(300)]
    turns_df = conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    (rendering,) = format_conversations(turns_df, template).collect()
    assert (rendering.formatted, rendering.rewrites_history) == (
        template(turns),
        rewrites,
    )
    assert get_span_texts(rendering) == [
        line.split(": ")[1] for line in template(turns).splitlines()
    ]


def test_turns_containing_control_strings_round_trip(spark):
    turns = [
        Turn(role, r"\### Assistant: </turn> ok") for role in ("user", "assistant")
    ]
    turns_df = conversations(spark, [(-7, n, *turn) for n, turn in enumerate(turns)])
    assert rows(conversation_digests(turns_df)) == [expected_digest(-7, turns)]


@pytest.mark.parametrize("turns_per_piece", [2, 128, None])
def test_edge_case_rows_round_trip_in_deterministic_order(spark, turns_per_piece):
    long_text = "<&>" * 300_000
    input_rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", None),
    ]
    input_rows += [
        (1, 0, None, "first"),
        (1, 2, "user", "b"),
        (None, 0, "assistant", long_text),
    ]
    expected_turns = [
        ("", "first"),
        ("assistant", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    chunks_df = format_conversations(
        conversations(spark, input_rows), turns_per_piece=turns_per_piece
    )
    assert rows(digest_conversations(chunks_df)) == [
        expected_digest(None, [Turn("assistant", long_text)]),
        expected_digest(1, expected_turns),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        rows(digest_conversations(format_conversations(conversations(spark, [])))) == []
    )
