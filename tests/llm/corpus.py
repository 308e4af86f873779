"""Small corpora. Their words, languages and insults are all made up for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "ne", "sa", "yo", "chi", "wa", "ro", "ki", "ma"],
    "bb": [
        "str",
        "öl",
        "und",
        "pfe",
        "äch",
        "berg",
        "zw",
        "üt",
        "gl",
        "eß",
        "hof",
        "elb",
    ],
    "cc": ["жи", "до", "лю", "ст", "ва", "ны", "про", "ч", "ще", "гу", "бя", "эк"],
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    bitmap block component_id content count draw family fingerprint first_slot high home id item_id
    key language line low mix n_lines position rank score shard size slot target text_hash toxic
    unwanted weight _salt _their_source
""".split()


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, count, lang))


def table(spark, schema: pa.Schema, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing fields with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples, plus all conflicting columns."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit(f"my {name}") for name in names})


def min_edit_distance(item: list, text: list, match_substring: bool = True) -> int:
    """Return the edit distance from ``item`` to the closest substring of ``text``.

    Computes the full DP table. If ``match_substring`` is false, compares against all of ``text``.
    """
    costs = [0 if match_substring else length for length in range(len(text) + 1)]
    for row, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [row]
        for col, word in enumerate(text):
            costs.append(
                min(
                    prev_costs[col] + (word != item_word),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs) if match_substring else costs[-1]
