"""Test configuration file loading and validation."""

from __future__ import annotations

from datetime import date

import pytest

from churnlight.config import FileSource, Stages, load_config, read_feature_list
from churnlight.configs import load_packaged_config
from churnlight.errors import ConfigError
from churnlight.operators.joins import JoinCondition

MINIMAL_CONFIG = 'score_name = "s"\nfeatures = ["x"]\n'


@pytest.mark.parametrize("name", ["contracts", "subscribers", "deliveries"])
def test_packaged_configurations_list_18_features(name):
    assert len(load_packaged_config(name).features) == 18


def test_feature_list_ignores_line_breaks_duplicates_and_trailing_comma(tmp_path):
    (tmp_path / "features.txt").write_text("﻿a,\r\n b , a,\nc,\n", encoding="utf-8")
    assert read_feature_list(tmp_path / "features.txt") == ("a", "b", "c")


def test_parses_toml_sections_into_config(tmp_path):
    sections = """
        stages = { score = true }
        training = { first_test_date = 2018-01-31 }
        score_source = { kind = "files", path = "in", schema = "x int" }
        [train_source]
        kind = "population"
        query_file = "population.sql"
        table = "population"
        base_table = "base"
        conditions = [["id", "=", "id"], ["day", "between", ["start", "end"]]]
    """
    (tmp_path / "score.toml").write_text(MINIMAL_CONFIG + sections)
    config = load_config(tmp_path / "score.toml")
    assert config.stages == Stages(score=True)
    assert config.training.first_test_date == date(2018, 1, 31)
    assert config.score_source == FileSource("in", "x int")
    assert config.train_source.query_file == str(tmp_path / "population.sql")
    assert config.train_source.conditions[1] == JoinCondition(
        "day", "between", ("start", "end")
    )


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [
        ("scorename = 1", "scorename"),
        ("training.k_folds = 3", "k_folds"),
        ("training.folds = 1", "2 folds"),
        ("training.positive_weight = 0", "positive_weight"),
        ("training.first_test_date = 'soon'", "must be a date"),
        ("training.grid.booster = 'forest'", "forest"),
        ("evaluation.report_format = 'pdf'", "pdf"),
        ("train_source.kind = 'magic'", "kind"),
        ("= 1", "not valid TOML"),
    ],
)
def test_rejects_invalid_settings_at_load_time(tmp_path, setting, complaint):
    (tmp_path / "score.toml").write_text(MINIMAL_CONFIG + setting)
    with pytest.raises(ConfigError, match=complaint):
        load_config(tmp_path / "score.toml")
