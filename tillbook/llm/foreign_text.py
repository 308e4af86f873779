"""Generate synthetic out-of-distribution text to train a classifier to detect unknown languages."""

import string
from collections.abc import Sequence

import numpy as np

_UNICODE_PAGE_SIZE = 128
_SAMPLE_LENGTH = 64
_VOWELS = "aeiouy"
_CONSONANTS = "".join(sorted(set(string.ascii_lowercase) - set(_VOWELS)))
_ALPHABETS = (
    string.ascii_letters + string.digits + "+/",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase,
    string.digits + "abcdef",
)


def generate_foreign_texts(
    training_texts: Sequence[str], count: int, rng: np.random.Generator
) -> list[str]:
    """Generate short samples: rare scripts, encoded data, repeated characters, permuted letters."""
    code_points = np.frombuffer("".join(training_texts).encode("utf-32-le"), np.uint32)
    page_counts = np.bincount(
        code_points // _UNICODE_PAGE_SIZE, minlength=0x10000 // _UNICODE_PAGE_SIZE
    )
    rare_pages = np.flatnonzero(
        page_counts[: 0x10000 // _UNICODE_PAGE_SIZE] <= len(code_points) // 10_000
    )
    # Favour low Unicode pages, which hold most scripts. Higher pages are mostly ideographs.
    weights = 1 / (rare_pages + 1)
    sampled_pages = iter(rng.choice(rare_pages, count, p=weights / weights.sum()))
    generators = [
        lambda: _random_script_text(next(sampled_pages), rng),
        lambda: _random_script_text(next(sampled_pages), rng),
        lambda: _random_string(
            _ALPHABETS[rng.integers(len(_ALPHABETS))], _SAMPLE_LENGTH, rng
        ),
        lambda: _random_string(string.ascii_letters, rng.integers(1, 3), rng)
        * _SAMPLE_LENGTH,
        *[
            lambda: _permute_letters(
                training_texts[rng.integers(len(training_texts))], rng
            )
        ]
        * 3,
    ]
    return [text for i in range(count) if (text := generators[i % len(generators)]())]


def _random_string(alphabet: str, length: int, rng: np.random.Generator) -> str:
    return "".join(
        alphabet[index] for index in rng.integers(len(alphabet), size=length)
    )


def _random_script_text(page: int, rng: np.random.Generator) -> str:
    letters = "".join(
        filter(
            str.isalpha,
            map(chr, range(page * _UNICODE_PAGE_SIZE, (page + 1) * _UNICODE_PAGE_SIZE)),
        )
    )
    spaces = " " * (len(letters) // 6 * rng.integers(2))
    return letters and _random_string(letters + spaces, _SAMPLE_LENGTH, rng)


def _permute_letters(text: str, rng: np.random.Generator) -> str:
    """Apply a random substitution cipher that permutes vowels and consonants separately.

    Return an empty string unless more than half of the characters change.
    """
    old = _VOWELS + _CONSONANTS
    new = "".join(
        "".join(rng.permutation(list(letters))) for letters in (_VOWELS, _CONSONANTS)
    )
    permuted = text.translate(str.maketrans(old + old.upper(), new + new.upper()))
    return permuted if 2 * sum(map(str.__ne__, text, permuted)) > len(text) else ""
