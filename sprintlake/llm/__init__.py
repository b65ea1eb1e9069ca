"""Preparing text corpora for language-model training: identification, deduplication, redaction, formatting and packing."""

from __future__ import annotations

from pathlib import Path


def sql_text(name: str) -> str:
    """Reference SQL stored beside the operators of this package."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
