"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "It's 3.14, isn't it?  They'll say: \"no\"...\n\n\n  indented\r\nline \n",
    "no break  em  wide　 next\u0085 unit\x1f sep",
    "Grüße à tous, señor. 你好，世界 🙂🙂 Привет é́",
    "a  <|endoftext|>  b<|endoftext|>c <s> </s> <unk> <0x41>",
    "nul\x00byte ▁marker▁ ▁ end",
    "gaps" + "".join(" " * n + "x" for n in range(1, 40)) + " " * 35,
    "z" * 5_000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    *"row group size order place node root tile cell key content digest draw pattern".split(),
    *"block copies count links source_size _salt _key _slice _fields _pattern _draw".split(),
    "with.dot",
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each with its name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES])


def clashing_columns_preserved(df: DataFrame) -> bool:
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def prose(n_words: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Generate ``n_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each node's connected component, including the node itself."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
