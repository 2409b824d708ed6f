"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for internal columns and lambda variables.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "count",
    "salt",
    "spans",
    "lines",
    "words",
    "rate",
    "draw",
    "place",
    "number",
    "data",
    "start",
    "chunk",
    "bucket",
    "one",
    "at",
    "_slice",
    "_task",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "two words",
    "É é\x0bnul\0byte x",
    "😀" * 70,
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdeéfgß", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_corpus_with_duplicates(seed: int) -> list[tuple]:
    """Build a corpus with edge cases, near-duplicate clusters, a chain of edits and a shared footer."""
    rng = random.Random(seed)
    footer = random_text(rng, 18)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab" * 3000, "x" + "ab" * 90]
    for cluster_size in (2, 3, 5, 40):
        original = random_text(rng, rng.randint(60, 200))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(cluster_size)
        ]
    texts.append(random_text(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        f"{random_text(rng, rng.randint(0, 30))}\n{footer} {random_text(rng, 1)}"
        for _ in range(40)
    ]
    long_text = random_text(rng, 12_000)
    texts += [long_text, apply_random_edits(rng, long_text, 30)]
    ids = rng.sample(range(-50, 2**40, 2**30 + 7), len(texts))
    return sorted(zip(ids, texts))
