"""Locate and read tokenizer JSON files."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from smeltery.settings import MissingSettingError
from smeltery.storage import files


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingSettingError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{tokenizer_dir}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer through Spark's file systems if the path has a scheme, otherwise from the submitting machine."""
    return (
        files.read_text(spark, path)
        if urlsplit(path).scheme
        else Path(path).read_text(encoding="utf-8")
    )
