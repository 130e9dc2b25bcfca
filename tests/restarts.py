"""Fault injection helpers for testing crash recovery."""

from pathlib import Path


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def crash(*_, **__):
    raise SimulatedCrash


def remove_last_batch_commit(out_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_commit = max(
        Path(out_dir).glob("_progress/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
