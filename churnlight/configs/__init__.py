"""Configurations bundled with the package.

``contracts`` reads the warehouse, ``subscribers`` reads the flat export, and ``deliveries`` reads
that export's raw CSV lines.
"""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from churnlight.config import Config, load_config

CONFIG_DIR = Path(__file__).parent


def load_packaged_config(name: str, table_dir: str | None = None) -> Config:
    """Load the bundled ``<name>.toml``, with ``table_dir`` as its input table directory."""
    return replace(load_config(CONFIG_DIR / f"{name}.toml"), table_dir=table_dir)
