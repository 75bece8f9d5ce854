"""Fault injection for failing a job immediately before or after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillroll.sources import files


@contextmanager
def stopped_at_commit(
    table_path: str, after: bool = False, version: int | None = None
) -> Iterator[None]:
    """Inject an error at a table commit, once the data files are written, and assert that the job raises it."""
    original_create_text = files.create_text
    commit_prefix = f"{table_path}/_commits/" + (
        "" if version is None else f"{version:08d}"
    )

    def create_text_or_fail(spark, path, text):
        if after or not path.startswith(commit_prefix):
            original_create_text(spark, path, text)
        if path.startswith(commit_prefix):
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "create_text", create_text_or_fail)
        yield
