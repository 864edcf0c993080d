"""Fault injection helpers that crash a job just before or after it commits a new table version."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from fareweather.sources.files import Folder


@contextmanager
def _simulate_crash(table: str, published: bool) -> Iterator[None]:
    """Inject a failure at the next commit to ``table`` and assert that the wrapped block raises it."""
    original_create_json = Folder.create_json

    def create_json_with_crash(folder: Folder, name: str, value) -> None:
        is_target_commit = folder.path.endswith(f"/{table}/_versions")
        if published or not is_target_commit:
            original_create_json(folder, name, value)
        if is_target_commit:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "create_json", create_json_with_crash)
        yield


crash_before_publishing = partial(_simulate_crash, published=False)
crash_after_publishing = partial(_simulate_crash, published=True)
