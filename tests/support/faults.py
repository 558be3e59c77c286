"""Fault injection helpers that simulate a node failure at a chosen point or make files unreadable."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest


@contextmanager
def stopping_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Inject an error after `owner.method` has completed `calls` times, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, failing_wrapper)
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Overwrite `files` with dummy bytes so that any job reading them fails, and restore them on exit."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    try:
        for file, content in original_contents.items():
            file.write_bytes(b"?" * len(content))
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
