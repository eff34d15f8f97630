"""Dictionary encoding of frequent strings to reduce shuffle size.

Parquet stores a repeated string once, but a shuffle writes it out in every row. Sampling only
decides which strings get a code. All others pass through unchanged, so the encoding is lossless.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlight.functions.expressions import column, array_literal, quoted

TEXT_SAMPLE_SHARE = 0.002
CODES_PER_COLUMN = 64
TRACKED_PER_COLUMN = 512
LONGEST_CODED_BYTES = 256
WORD_BYTES = 8


def find_frequent_strings(df: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    """Return the top strings, most frequent first, of each named column that encoding would shrink.

    This requires a scan, which is only worthwhile if most columns of ``df`` are candidate strings.
    """
    # Under a non-default collation, different strings can compare equal and would share a code.
    names = [name for name in names if df.schema[name].dataType == StringType()]
    if 2 * len(names) <= len(df.columns):
        return {}
    sample = df.select(*map(column, names)).sample(TEXT_SAMPLE_SHARE, seed=0)
    n_rows, *top_k_per_column = sample.selectExpr(
        "count(*)", *map(_top_strings_sql, names)
    ).first()
    dictionaries = {}
    for name, top_k in zip(names, top_k_per_column):
        counts = {text: n for text, n in top_k if text and n > 1}
        # In a shuffled row, a string is padded to whole 8-byte words and a code takes one word.
        n_words = sum(
            n * math.ceil(len(text.encode()) / WORD_BYTES) for text, n in counts.items()
        )
        if n_words > n_rows:
            dictionaries[name] = list(counts)
    return dictionaries


def _top_strings_sql(name: str) -> str:
    short_string_sql = f"if(octet_length({quoted(name)}) <= {LONGEST_CODED_BYTES}, {quoted(name)}, null)"
    return f"approx_top_k({short_string_sql}, {CODES_PER_COLUMN}, {TRACKED_PER_COLUMN})"


def _code_column_name(name: str) -> str:
    return f"_code_{name}"


def _code_offset(column_index: int) -> int:
    """Return the start of a column's code range. Disjoint ranges make rows compress better."""
    return column_index * (CODES_PER_COLUMN + 1)


def dictionary_encode(
    df: DataFrame, dictionaries: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each frequent string with null and store its dictionary code in a separate column."""
    passthrough_cols = [column(name) for name in df.columns if name not in dictionaries]
    code_cols, fallback_cols = [], []
    for i, (name, values) in enumerate(dictionaries.items()):
        position = F.array_position(array_literal(values, "string"), column(name))
        code_cols.append(
            (F.coalesce(position, F.lit(0)) + _code_offset(i)).alias(
                _code_column_name(name)
            )
        )
        fallback_cols.append(F.when(position == 0, column(name)).alias(name))
    return df.select(*passthrough_cols, *code_cols, *fallback_cols)


def dictionary_decode(
    df: DataFrame, dictionaries: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Restore the strings encoded by :func:`dictionary_encode` and drop the code columns."""
    decoded_cols = {}
    for i, (name, values) in enumerate(dictionaries.items()):
        position = column(_code_column_name(name)).cast("int") - _code_offset(i)
        decoded_cols[name] = F.coalesce(
            column(name), F.get(array_literal(values, "string"), position - 1)
        )
    return df.withColumns(decoded_cols).drop(*map(_code_column_name, dictionaries))
