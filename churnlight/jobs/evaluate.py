"""Evaluation stage: measure the saved model's performance on the stored test set."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlight.config import Evaluation
from churnlight.jobs.project import Project
from churnlight.models import importance
from churnlight.models.classifiers import TreeEnsemble
from churnlight.models.storage import load_model, build_model_tables
from churnlight.operators import calibration, confusion, curves
from churnlight.session import run_concurrently
from churnlight.sources.files import HadoopFileSystem
from churnlight.sources.reports import write_reports
from churnlight.sources.scratch import materialize

MODEL_KEY_COLUMNS = ["score_name"]
SUMMARY_METRICS_FILE = "headline.json"


@dataclass(frozen=True)
class SummaryMetrics:
    """Key evaluation metrics. Those that compare classes are None unless both classes are present.

    Confusion counts are computed at the Youden ``threshold``. ``top_decile_rate`` is the positive
    rate above the 90th score percentile, and ``top_feature`` is the feature with the most splits.
    """

    n_rows: int = 0
    n_positive: int = 0
    auc: float | None = None
    best_f1: float | None = None
    threshold: float | None = None
    tp: int | None = None
    fp: int | None = None
    fn: int | None = None
    tn: int | None = None
    top_decile_rate: float | None = None
    top_feature: str | None = None


def evaluate(project: Project) -> SummaryMetrics:
    """Replace the evaluation output with the enabled reports and return the summary metrics.

    The test set is scored once and aggregated to ranked distinct scores, which the reports share.
    """
    spark = project.spark
    config = project.config
    settings = project.config.evaluation
    model = load_model(spark, project.model_folder())
    test_df = project.test_set.read()
    scored = model.predict(test_df).withColumn("score_name", F.lit(config.score_name))
    label = config.target.label()
    counts = curves.materialize_score_counts(
        scored, MODEL_KEY_COLUMNS, F.col("probability"), label
    )
    ranked = materialize(curves.rank_scores(counts, MODEL_KEY_COLUMNS, distinct=True))

    reports = _build_score_reports(ranked, settings)
    top_feature = None
    if isinstance(model, TreeEnsemble):
        top_feature = next(iter(importance.feature_order(model)), None)
        if settings.importance:
            reports |= _build_importance_reports(project, model)

    with project.output("evaluation").publish() as output_dir:
        write_task = partial(
            write_reports, spark, reports, output_dir, settings.report_format
        )
        metrics, _ = run_concurrently(
            spark, [partial(_compute_metrics, ranked), write_task]
        )
        summary = SummaryMetrics(**metrics, top_feature=top_feature)
        HadoopFileSystem(spark).write_json(
            f"{output_dir}/{SUMMARY_METRICS_FILE}", asdict(summary)
        )
    return summary


def _build_importance_reports(
    project: Project, model: TreeEnsemble
) -> dict[str, DataFrame]:
    split_counts = importance.split_counts(**build_model_tables(project.spark, model))
    return {
        "feature_importance": importance.importance_report(
            split_counts, project.dictionary()
        ),
        "column_importance": importance.column_importance(split_counts).orderBy(
            "sort_no"
        ),
    }


def _build_score_reports(
    ranked: DataFrame, settings: Evaluation
) -> dict[str, DataFrame]:
    reports = {}
    if settings.roc:
        reports["roc_curve"] = curves.compute_roc_curve(
            ranked, MODEL_KEY_COLUMNS
        ).orderBy(F.desc("threshold"))
    if settings.metrics:
        reports["metric_curve"] = curves.compute_metric_curve(
            ranked, MODEL_KEY_COLUMNS
        ).orderBy(F.desc("threshold"))
    if settings.confusion:
        counts = confusion.count_at_youden_threshold(
            ranked, MODEL_KEY_COLUMNS
        ).withColumn("is_youden", F.lit(True))
        if settings.thresholds:
            custom_counts = confusion.count_at_thresholds(
                ranked, MODEL_KEY_COLUMNS, settings.thresholds
            )
            counts = counts.unionByName(
                custom_counts.withColumn("is_youden", F.lit(False))
            )
        reports["confusion_matrix"] = confusion.unpivot_confusion_counts(
            counts, [*MODEL_KEY_COLUMNS, "is_youden"]
        )
    if settings.deciles:
        deciles = calibration.compute_calibration_bins(ranked, MODEL_KEY_COLUMNS)
        reports["score_deciles"] = deciles.orderBy("score_group")
    if settings.distribution:
        histograms = calibration.compute_score_histograms(
            ranked, MODEL_KEY_COLUMNS, settings.distribution_bins
        )
        reports["score_distribution"] = histograms
    return reports


def _compute_metrics(ranked: DataFrame) -> dict:
    in_top_decile = (
        "10 * (n_positive + n_negative - tp - fp) > 9 * (n_positive + n_negative - 1)"
    )
    top_decile_rate = F.expr(
        f"sum(positives) FILTER (WHERE {in_top_decile}) "
        f"/ sum(positives + negatives) FILTER (WHERE {in_top_decile}) AS top_decile_rate"
    )
    summaries = [
        curves.compute_roc_auc(ranked, MODEL_KEY_COLUMNS, top_decile_rate).selectExpr(
            "n_positive + n_negative AS n_rows", "n_positive", "auc", "top_decile_rate"
        ),
        confusion.count_at_youden_threshold(ranked, MODEL_KEY_COLUMNS).drop(
            *MODEL_KEY_COLUMNS
        ),
        curves.compute_metric_curve(ranked, MODEL_KEY_COLUMNS).agg(
            F.max("f1_score").alias("best_f1")
        ),
    ]
    totals, youden_row, f1_row = run_concurrently(
        ranked.sparkSession, [s.first for s in summaries]
    )
    metrics = totals.asDict() if totals else {}
    if youden_row:
        metrics |= youden_row.asDict() | f1_row.asDict()
    return metrics
