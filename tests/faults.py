"""Fault injection helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from pitchpace import filesystem
from pitchpace.sources.commits import StagedWrite
from pitchpace.sources.replacements import PartitionReplacement


@contextmanager
def stop_while_swapping_partitions() -> Iterator[None]:
    """Interrupt the block after old partitions are removed but before new ones are moved in."""
    original_move_files = PartitionReplacement._move_files

    def fail_mid_swap(
        replacement: PartitionReplacement, new: str, retired: str
    ) -> None:
        original_move_files(replacement, "nothing", retired)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionReplacement, "_move_files", fail_mid_swap)
        yield


@contextmanager
def stop_after_markers(n_written: int) -> Iterator[None]:
    """Interrupt the block mid-commit, after ``n_written`` commit markers have been written."""
    original_commit = StagedWrite.commit
    allowed_commits = iter(range(n_written))

    def commit_or_fail(staged: StagedWrite) -> None:
        if next(allowed_commits, None) is None:
            raise InterruptedError
        original_commit(staged)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedWrite, "commit", commit_or_fail)
        yield


@contextmanager
def another_run() -> Iterator[None]:
    """Patch the run id to simulate writes from a different process."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "RUN_ID", "0123456789ab")
        yield
