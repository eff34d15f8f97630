"""Feature display labels from the data dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlight.functions.expressions import array_literal
from churnlight.functions.text import text_or_default, wrap_words
from churnlight.sources.small import create_local_dataframe

# Source column for each label language. RF is the raw feature name.
LANGUAGES = {"EN": "var_def_en", "DE": "var_def_de", "RF": "raw_var"}


def with_definitions(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``var_def_en`` and ``var_def_de`` to a table with one row per ``raw_var``.

    Use the last entry that matches the name exactly. Fall back to the feature name if there is no
    match or the entry has no text.
    """
    text_cols = ["var_def_en", "var_def_de"]
    last_entries = (
        dictionary.groupBy("raw_var")
        .agg(F.max_by(F.struct(*text_cols), "entry_no").alias("entry"))
        .select("raw_var", "entry.*")
    )
    joined = features.join(last_entries, "raw_var", "left")
    return joined.withColumns(
        {name: text_or_default(F.col(name), F.col("raw_var")) for name in text_cols}
    )


def _lookup_definitions(names: Sequence[str], dictionary: DataFrame) -> DataFrame:
    features = create_local_dataframe(
        dictionary.sparkSession, [(name,) for name in names], "raw_var string"
    )
    entries = dictionary.filter(
        F.array_contains(array_literal(names, "string"), F.col("raw_var"))
    )
    return with_definitions(features, entries)


def build_display_labels(
    names: Sequence[str], dictionary: DataFrame, width: int
) -> DataFrame:
    """Return each feature's ``definition`` in every ``lang``, plus a line-``wrapped`` version."""
    labels = F.array(
        *[
            F.struct(F.lit(lang).alias("lang"), F.col(text_col).alias("definition"))
            for lang, text_col in LANGUAGES.items()
        ]
    )
    return (
        _lookup_definitions(names, dictionary)
        .select(F.col("raw_var").alias("feature"), F.inline(labels))
        .withColumn("wrapped", wrap_words(F.col("definition"), width))
    )


class FeatureTitles:
    """Report titles for the given features, looked up once and cached on the driver.

    ``language`` is ``EN``, ``DE`` or ``RF``; any other string is used as every feature's title.
    """

    def __init__(
        self, names: Sequence[str], dictionary: DataFrame, language: str, width: int
    ):
        title = F.col(LANGUAGES[language]) if language in LANGUAGES else F.lit(language)
        title_cols = [
            title.alias("title"),
            wrap_words(title, width).alias("wrapped_title"),
        ]
        self._titles = (
            _lookup_definitions(names, dictionary)
            .select("raw_var", *title_cols)
            .toArrow()
        )
        self._width = width

    def add(self, report: DataFrame) -> DataFrame:
        """Add ``title`` and ``wrapped_title``, plus ``wrapped_category`` if ``category`` exists."""
        lookup_arrays = {
            name: array_literal(self._titles[name].to_pylist(), "string")
            for name in self._titles.column_names
        }
        index = (
            F.array_position(lookup_arrays.pop("raw_var"), F.col("feature")).cast("int")
            - 1
        )
        new_cols = {name: F.get(array, index) for name, array in lookup_arrays.items()}
        if "category" in report.columns:
            new_cols["wrapped_category"] = wrap_words(F.col("category"), self._width)
        return report.withColumns(new_cols)
