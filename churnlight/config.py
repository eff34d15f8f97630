"""Pipeline configuration and its TOML loader. TOML sections and keys mirror the classes below."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from pathlib import Path
from typing import Any

from churnlight.errors import ConfigError
from churnlight.functions.missing import NUMERIC_FILL
from churnlight.functions.target import Target
from churnlight.models.parameters import expand_grid
from churnlight.operators.joins import JoinCondition
from churnlight.sources.reports import REPORT_FORMATS


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigError(message)


@dataclass(frozen=True)
class Stages:
    """Flags for the stages to run, in execution order. Stage outputs are archived afterwards."""

    extract_train: bool = False
    extract_score: bool = False
    explore: bool = False
    train: bool = False
    evaluate: bool = False
    score: bool = False


FULL_TRAIN = Stages(extract_train=True, explore=True, train=True, evaluate=True)
FULL_SCORE = Stages(extract_score=True, score=True)


@dataclass(frozen=True)
class PopulationSource:
    """A population selected by ``query_file``, saved as ``table`` and joined to ``base_table``."""

    query_file: str
    table: str
    base_table: str
    conditions: Sequence[JoinCondition]
    join_type: str = "left"


@dataclass(frozen=True)
class FileSource:
    """Input CSV files at ``path``, with columns declared by the DDL string ``schema``.

    Columns are matched using each file's header. Extra columns are ignored, and a file with a
    missing column is rejected. ``name_column`` adds a column with each row's source file name.
    """

    path: str
    schema: str
    line_break: str | None = None
    name_column: str | None = None


@dataclass(frozen=True)
class RawLinesSource:
    """A landing ``table`` of raw CSV lines, from which the input files are reconstructed.

    The table has the columns ``file_name``, ``line_no`` (1-based) and ``line_text``.
    Fields are read in ``schema`` order, regardless of any header line.
    """

    table: str
    schema: str


@dataclass(frozen=True)
class TableSource:
    """A flat ``table`` containing all features, some of which are numbers stored as strings."""

    table: str
    text_numbers: Sequence[str] = ()


Source = PopulationSource | FileSource | RawLinesSource | TableSource
SOURCE_TYPES = {
    "population": PopulationSource,
    "files": FileSource,
    "landed": RawLinesSource,
    "table": TableSource,
}


@dataclass(frozen=True)
class Reporting:
    """Base settings for reporting stages: the output format, ``csv`` or ``parquet``."""

    report_format: str = "csv"

    def __post_init__(self):
        _require(
            self.report_format in REPORT_FORMATS,
            f"Unknown format {self.report_format!r}",
        )


@dataclass(frozen=True)
class Exploration(Reporting):
    """Settings for the numeric and categorical profiling reports.

    Histograms cover more than the fraction ``coverage`` of a feature's values. A category must
    account for at least ``min_support`` of all rows. ``positive_weight`` corrects the percentages
    for oversampled positives. With ``all_classes``, every distinct target value is treated as a
    class, not just the two configured ones.
    """

    numeric: bool = True
    categorical: bool = True
    all_classes: bool = False
    coverage: float = 0.9
    min_support: float = 0.01
    positive_weight: float = 1.0
    title_language: str = "DE"
    title_width: int = 60


@dataclass(frozen=True)
class Training:
    """Settings for model selection and training.

    Rows dated ``first_test_date`` or later form the test set; if it is unset, a random
    ``test_share`` is held out. Candidates from the hyperparameter ``grid`` are compared using
    ``folds`` stratified folds or, if ``eval_share`` is set, a single validation set of that
    fraction. ``features`` restricts the run's feature list for training only.

    ``rows_per_class`` randomly downsamples the training rows to that many per target value; the
    extract and the test set are unaffected. ``max_categories`` limits the number of categories in
    a model. ``parallel_fits`` is the maximum number of concurrent fits, reduced for large matrices.
    """

    features: Sequence[str] = ()
    thin_correlated: bool = True
    correlation_bound: float = 0.8
    test_share: float = 0.2
    first_test_date: date | None = None
    folds: int = 5
    eval_share: float = 0.0
    positive_weight: float = 1.0
    numeric_fill: float = NUMERIC_FILL
    rows_per_class: int | None = None
    max_categories: int | None = None
    parallel_fits: int = 10
    grid: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        expand_grid(self.grid)
        _require(
            0 < self.test_share < 1 and 0 <= self.eval_share < 1,
            "Shares lie between 0 and 1",
        )
        _require(self.folds >= 2, "Cross-validation needs at least 2 folds")
        _require(self.positive_weight > 0, "positive_weight must be above 0")
        is_valid_row_limit = self.rows_per_class is None or self.rows_per_class > 0
        _require(is_valid_row_limit, "rows_per_class must be above 0")
        _require(
            isinstance(self.first_test_date, date | None),
            "first_test_date must be a date",
        )


@dataclass(frozen=True)
class Evaluation(Reporting):
    """Settings for the reports that evaluate the model on the test set.

    The confusion matrix is computed at the Youden threshold and at each of ``thresholds``.
    """

    importance: bool = True
    roc: bool = True
    metrics: bool = True
    confusion: bool = True
    deciles: bool = True
    distribution: bool = True
    thresholds: Sequence[float] = ()
    distribution_bins: int = 100


@dataclass(frozen=True)
class Explanation(Reporting):
    """Settings for optionally explaining a ``share`` of the test set during evaluation."""

    enabled: bool = False
    share: float = 0.05
    min_effect: float = 0.01
    coverage: float = 0.95
    boxes: bool = False
    interactions: bool = False
    title_language: str = "DE"
    title_width: int = 35

    def __post_init__(self):
        super().__post_init__()
        _require(
            0 < self.share <= 1,
            "The share of rows to explain must be above 0 and at most 1",
        )


@dataclass(frozen=True)
class Config:
    """Top-level configuration for one score's pipeline.

    Input tables are ``<table_dir>/<name>.parquet``, or catalog tables if ``table_dir`` is unset.
    Feature definitions come from ``dictionary_table`` or from the CSV file ``dictionary_file``.
    ``unique_key`` lists the columns that identify an extract row; without it, random splits of
    files and flat tables require a shuffle. ``seed`` makes the splits of a stored extract and the
    explanation sample of a stored test set reproducible.
    """

    score_name: str
    features: Sequence[str]
    table_dir: str | None = None
    dictionary_table: str | None = None
    dictionary_file: str | None = None
    entity_column: str = "contract_id"
    date_column: str = "full_dt"
    unique_key: Sequence[str] = ()
    seed: int = 1
    target: Target = Target()
    stages: Stages = FULL_TRAIN
    train_source: Source | None = None
    score_source: Source | None = None
    exploration: Exploration = Exploration()
    training: Training = field(default_factory=Training)
    evaluation: Evaluation = Evaluation()
    explanation: Explanation = Explanation()

    def changed(self, section: str, **settings: Any) -> Config:
        """Return a copy with the given settings overridden in ``section``."""
        return replace(self, **{section: replace(getattr(self, section), **settings)})


SECTIONS = {
    "target": Target,
    "stages": Stages,
    "exploration": Exploration,
    "training": Training,
    "evaluation": Evaluation,
    "explanation": Explanation,
}


def read_feature_list(path: str | Path) -> tuple[str, ...]:
    """Read feature names from a comma-separated file, stripping whitespace and deduplicating."""
    names = (
        name.strip() for name in Path(path).read_text(encoding="utf-8-sig").split(",")
    )
    return tuple(dict.fromkeys(name for name in names if name))


def load_config(path: str | Path) -> Config:
    """Load a TOML config, resolving feature, dictionary and query file paths relative to it."""
    config_dir = Path(path).parent
    try:
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except tomllib.TOMLDecodeError as error:
        raise ConfigError(f"{path} is not valid TOML: {error}") from error
    if "features_file" in settings:
        settings["features"] = read_feature_list(
            config_dir / settings.pop("features_file")
        )
    if "dictionary_file" in settings:
        settings["dictionary_file"] = str(config_dir / settings["dictionary_file"])
    for name in SECTIONS.keys() & settings.keys():
        settings[name] = _build(SECTIONS[name], settings[name], name)
    for name in {"train_source", "score_source"} & settings.keys():
        settings[name] = _build_source(settings[name], config_dir, name)
    return _build(Config, settings, str(path))


def parse_conditions(triples: Sequence[Sequence]) -> tuple[JoinCondition, ...]:
    """Parse ``[left, operator, right]`` join conditions. For ``between``, ``right`` is a pair."""
    _require(
        all(len(triple) == 3 for triple in triples), "A join condition has three parts"
    )
    return tuple(
        JoinCondition(left, operator, right if isinstance(right, str) else tuple(right))
        for left, operator, right in triples
    )


def _build_source(settings: dict, config_dir: Path, name: str) -> Source:
    kind = settings.pop("kind", None)
    _require(
        kind in SOURCE_TYPES,
        f"The kind of {name} must be one of {', '.join(SOURCE_TYPES)}",
    )
    if "query_file" in settings:
        settings["query_file"] = str(config_dir / settings["query_file"])
    if "conditions" in settings:
        settings["conditions"] = parse_conditions(settings["conditions"])
    return _build(SOURCE_TYPES[kind], settings, name)


def _build(config_cls: type, settings: Mapping[str, Any], name: str):
    try:
        return config_cls(**settings)
    except TypeError as error:
        raise ConfigError(f"Bad settings in {name}: {error}") from error
