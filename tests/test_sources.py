"""Readers against small hand-made files."""

from __future__ import annotations

import os


def _write(folder: str, name: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_shared_folder_must_be_named(monkeypatch):
    import pytest

    from regiograph.session import shared_root

    class Unset:
        """A session without any folder."""
        def __getattr__(self, name):
            return Unset() if name in ("sparkContext",) else lambda *a: None if name != "getConf" else Unset()
        def get(self, *_):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Unset())
