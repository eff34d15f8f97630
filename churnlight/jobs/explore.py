"""Exploration stage: profile each feature in the training extract against the target."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlight.functions.expressions import column
from churnlight.jobs.project import Project
from churnlight.operators.categories import (
    count_by_category,
    compute_class_rates,
    compute_class_shares,
)
from churnlight.operators.coverage import CoverageRule
from churnlight.operators.dictionary import FeatureTitles
from churnlight.operators.distributions import ClassDistributions
from churnlight.operators.features import require_columns, classify_features
from churnlight.session import run_concurrently
from churnlight.sources.reports import write_reports
from churnlight.sources.scratch import materialize

HISTOGRAMS = "numeric_histograms"
CLASS_MEANS = "numeric_means"
CATEGORY_RATES = "category_rates"


def explore(project: Project) -> str:
    """Replace the exploration output with the enabled reports and return its directory."""
    spark = project.spark
    config = project.config
    settings = project.config.exploration
    train_df = project.train_extract.read()
    dictionary = project.dictionary()
    require_columns(train_df, [config.target.name], "training extract")
    features = classify_features(train_df, config.features, config.target.name)
    titles = FeatureTitles(
        features.names, dictionary, settings.title_language, settings.title_width
    )

    def build_numeric_reports() -> dict[str, DataFrame]:
        coverage_rule = CoverageRule(settings.coverage)
        distributions = ClassDistributions(
            train_df,
            features.numeric,
            config.target,
            coverage_rule,
            settings.all_classes,
        )
        sort_columns = ["feature", column(config.target.name)]
        return {
            HISTOGRAMS: distributions.histograms().orderBy(*sort_columns, "bin_no"),
            CLASS_MEANS: distributions.means().orderBy(*sort_columns),
        }

    def build_categorical_reports() -> dict[str, DataFrame]:
        if settings.all_classes:
            target = config.target.name
            shares = compute_class_shares(
                train_df, features.categorical, target, settings.min_support
            )
            return {
                CATEGORY_RATES: shares.orderBy("feature", "category", column(target))
            }
        counts = materialize(
            count_by_category(train_df, features.categorical, config.target)
        )
        rates = compute_class_rates(
            counts, settings.min_support, settings.positive_weight
        )
        return {CATEGORY_RATES: rates.orderBy("feature", "category")}

    builder_flags = {
        build_numeric_reports: settings.numeric,
        build_categorical_reports: settings.categorical,
    }
    results = run_concurrently(
        spark, [builder for builder, enabled in builder_flags.items() if enabled]
    )
    reports = {
        name: titles.add(report)
        for result in results
        for name, report in result.items()
    }
    with project.output("exploration").publish() as output_dir:
        write_reports(spark, reports, output_dir, settings.report_format)
    return output_dir
