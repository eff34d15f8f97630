"""Explanation stage: compute feature attributions for the saved model on the stored test set."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlight.functions.expressions import array_literal
from churnlight.jobs.project import ROWS_TABLE, Project
from churnlight.jobs.train import STATS_TABLE
from churnlight.models import effects, importance, interactions
from churnlight.models.attribution import Attributions, compute_attributions
from churnlight.models.classifiers import Classifier, TreeEnsemble
from churnlight.models.storage import load_model, build_model_tables
from churnlight.operators.dictionary import FeatureTitles
from churnlight.operators.profile import compute_numeric_stats
from churnlight.operators.sampling import DRAW, exact_sample, with_draw
from churnlight.session import run_concurrently
from churnlight.sources.files import HadoopFileSystem
from churnlight.sources.reports import write_report
from churnlight.sources.tables import read_table, row_position, table_path, write_table

CONTRIBUTIONS_TABLE = "row_contributions"
COLUMN_EFFECTS_TABLE = "column_effects"
REPORT_SORT_COLUMNS = (
    "feature_no",
    "sort_no",
    "feature_value",
    "value_from",
    "partner_from",
)


def explain(project: Project) -> DataFrame:
    """Replace the explanation output and return the mean effect of each model column.

    Each explained row is written with its ``contributions`` array. ``place`` in the mean effects
    gives each column's index in that array. The effect reports include each feature's title and
    its importance rank, ``feature_no``.
    """
    spark = project.spark
    config = project.config
    settings = project.config.explanation
    model = load_model(spark, project.model_folder())
    names = model.encoding.features.names
    titles = FeatureTitles(
        names, project.dictionary(), settings.title_language, settings.title_width
    )
    with project.output("explanation").publish() as output_dir:
        attributions = compute_attributions(
            _sample_rows_to_explain(project), model
        ).stored(output_dir, CONTRIBUTIONS_TABLE)
        mean_effects = write_table(
            _compute_column_effects(attributions, model),
            output_dir,
            COLUMN_EFFECTS_TABLE,
        )
        feature_order = array_literal(
            dict.fromkeys([*_rank_features(mean_effects, model), *names]), "string"
        )
        feature_rank = F.array_position(feature_order, F.col("feature")) - 1

        def save_report(name: str, builder: Callable[[], DataFrame]) -> None:
            report = titles.add(builder()).withColumn("feature_no", feature_rank)
            sorted_report = report.orderBy(
                *[c for c in REPORT_SORT_COLUMNS if c in report.columns]
            )
            write_report(sorted_report, output_dir, name, settings.report_format)

        builders = _get_effect_report_builders(
            project, model, attributions, mean_effects
        )
        run_concurrently(
            spark,
            [partial(save_report, name, builder) for name, builder in builders.items()],
        )
    return mean_effects


def _sample_rows_to_explain(project: Project) -> DataFrame:
    test_df = project.test_set.read()
    fraction = project.config.explanation.share
    if fraction == 1:
        return test_df
    indexed_df = test_df.withColumn("_position", row_position(ROWS_TABLE))
    keyed_df = with_draw(indexed_df, project.config.seed, ["_position"])
    return exact_sample(keyed_df, fraction).drop("_position", DRAW)


def _compute_column_effects(attributions: Attributions, model: Classifier) -> DataFrame:
    """Compute mean effects, adding ``n_splits`` and its rank ``sort_no`` for tree ensembles."""
    mean_effects = effects.mean_effects(attributions)
    if not isinstance(model, TreeEnsemble):
        return mean_effects
    split_counts = importance.split_counts(
        **build_model_tables(mean_effects.sparkSession, model)
    )
    ranking = importance.column_importance(split_counts)
    return ranking.selectExpr("abs_var", "sort_no", "var_imp AS n_splits").join(
        mean_effects, "abs_var"
    )


def _rank_features(mean_effects: DataFrame, model: Classifier) -> list[str]:
    """Rank features by split count for trees, or mean absolute contribution for linear models."""
    if isinstance(model, TreeEnsemble):
        return importance.feature_order(model)
    magnitudes = mean_effects.groupBy("raw_var").agg(
        F.sum("mean_abs_contribution").alias("size")
    )
    return [
        row.raw_var for row in magnitudes.orderBy(F.desc("size"), "raw_var").collect()
    ]


def _get_effect_report_builders(
    project: Project,
    model: Classifier,
    attributions: Attributions,
    mean_effects: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    settings = project.config.explanation
    stats = _get_feature_stats(project, model)
    coverage_rule = replace(effects.DEPENDENCE_COVERAGE, share=settings.coverage)
    builders = {
        "numeric_summary": partial(effects.numeric_summary, attributions),
        "numeric_dependence": partial(
            effects.dependence, attributions, stats, coverage_rule
        ),
        "missing_effects": partial(effects.missing_effects, mean_effects),
        "category_effects": partial(
            effects.category_effects, mean_effects, settings.min_effect
        ),
    }
    if settings.boxes:
        builders["category_boxes"] = partial(
            effects.category_boxes, attributions, settings.min_effect
        )
    if settings.interactions and isinstance(model, TreeEnsemble):
        builders["interaction_effects"] = partial(
            interactions.effects_by_partner, attributions, model
        )
    return builders


def _get_feature_stats(project: Project, model: Classifier) -> DataFrame:
    """Load the statistics saved with the model, or compute them from the test set if missing."""
    model_dir = project.model_folder()
    if HadoopFileSystem(project.spark).exists(table_path(model_dir, STATS_TABLE)):
        return read_table(project.spark, model_dir, STATS_TABLE)
    return compute_numeric_stats(
        project.test_set.read(), model.encoding.features.numeric
    )
