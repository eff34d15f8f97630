"""The command line: ``python -m churnlight --config score.toml --data-dir <folder>``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException

from churnlight.config import load_config
from churnlight.errors import ChurnlightError
from churnlight.jobs.run import run
from churnlight.session import local_settings, start_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "churnlight", description="Train and apply a churn model."
    )
    parser.add_argument("--config", required=True, help="the score's TOML file")
    parser.add_argument(
        "--data-dir", required=True, help="folder for all that the run stores"
    )
    parser.add_argument(
        "--table-dir", help="folder of the input tables, if not as configured"
    )
    parser.add_argument(
        "--model-dir", help="folder of the model, if not in the data folder"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    preset = parser.add_mutually_exclusive_group()
    preset.add_argument(
        "--full-train", action="store_true", help="run all training stages"
    )
    preset.add_argument(
        "--full-score", action="store_true", help="run all scoring stages"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a score, print a report on its stages as JSON, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("churnlight").setLevel(logging.INFO)
    try:
        config = load_config(options.config)
        settings = local_settings(options.local) if options.local else {}
        reports = run(
            start_session(config.score_name, settings),
            replace(config, table_dir=options.table_dir or config.table_dir),
            options.data_dir,
            options.model_dir,
            full_train=options.full_train,
            full_score=options.full_score,
        )
    except (ChurnlightError, AnalysisException, FileNotFoundError) as error:
        print(f"churnlight: {error}", file=sys.stderr)
        return 1
    print(
        json.dumps(
            {stage: asdict(report) for stage, report in reports.items()}, indent=2
        )
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
