"""Test data for the corpus operators. All texts are synthetic, including malformed ones."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "one\x00",
    "two  words",
    "two words",
    "Ünï é ΟΔΟΣ 漢字 \U0001f3b5 \x1c\x85 it's we'll <|endoftext|>",
    "1234 !!! ...",
    "x" * 40_000,
    "la " * 30_000,
    "\n" * 5_000,
]

# Names that operators use for output or intermediate columns.
CLASHING_NAMES = (
    "_salt block bucket component_id count document hash ids keep_id kept key length lines offset "
    "original piece position record rejected_id row score shard size slot source start target"
).split()


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None] | dict
) -> DataFrame:
    """Build a three-partition DataFrame from an id-to-text dict or a sequence (ids start at 0)."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, plus a dotted name and a map column."""
    return df.withColumns(
        {
            **{name: F.lit(name) for name in CLASHING_NAMES},
            "a.b": F.lit(None).cast("int"),
            "tags": F.create_map(F.lit("k"), F.lit(None).cast("int")),
        }
    )


def make_dirty_df(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Duplicate every row, append a row with a null id, and add clashing columns."""
    null_id_df = (
        df.orderBy(F.desc(id_col)).limit(1).withColumn(id_col, F.lit(None).cast("long"))
    )
    return with_clashing_columns(df.union(df).union(null_id_df))


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ba ke li mo nu ra so te"
) -> str:
    """Generate `n_words` random words of up to four syllables each."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with newly generated ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
