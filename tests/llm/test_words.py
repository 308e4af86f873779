import numpy as np
import pyarrow as pa

from tillbook.llm.documents import CHUNK_BYTES, chunk_slices
from tillbook.llm.words import STEM_MASK, split_words, word_spans


def extract_words(text: str) -> list[str]:
    return [text[start:end] for start, end in zip(*word_spans(text))]


def test_ignores_case_punctuation_and_whitespace():
    words = split_words(
        ["Die Straße, İst\tweit 42", "", "“DIE  STRASSE” — İST weit! (42)"]
    )
    assert words.counts.tolist() == [5, 0, 5]
    assert words.of(0).tolist() == words.of(2).tolist()
    assert len(set(words.of(0))) == 5


def test_spans_are_offsets_into_original_text():
    text = "ß ﬁn cafe\N{COMBINING ACUTE ACCENT}-\N{AUTOMOBILE}x 漢字ab"
    assert extract_words(text) == [
        "ß",
        "ﬁn",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "x",
        "漢",
        "字",
        "ab",
    ]
    assert split_words([text]).counts.tolist() == [7]


def test_words_with_same_prefix_share_stem_but_not_id():
    first, second, other = split_words(["walking walkies talking"]).ids
    assert (
        first != second and first & STEM_MASK == second & STEM_MASK != other & STEM_MASK
    )


def test_long_text_yields_same_word_ids_as_its_parts():
    parts = [f"word{i}" for i in range(40_000)] + ["x" * 200_000, "end"]
    assert np.array_equal(split_words([" ".join(parts)]).ids, split_words(parts).ids)
    assert len(set(split_words(parts).ids)) == len(parts)


def test_chunks_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(
        ["a", None, "b" * (CHUNK_BYTES + 1), "c", "d" * (CHUNK_BYTES - 1), "e"]
    )
    assert [(s.start, s.stop) for s in chunk_slices(texts)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
