"""Helpers for injecting job failures and reading published output without Spark."""

from pathlib import Path

import pandas as pd


def inject_failure_after(monkeypatch, module, name):
    """Patch a function to raise ``KeyboardInterrupt`` immediately after it completes."""
    original = getattr(module, name)

    def call_then_interrupt(*args, **kwargs):
        original(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(module, name, call_then_interrupt)


def read_with_pandas(release_dir: str, name: str) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(Path(release_dir, name).glob("*.csv"))),
        ignore_index=True,
    )
