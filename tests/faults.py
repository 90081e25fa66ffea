"""Fault injection helpers that simulate the on-disk state after a crash."""

from pathlib import Path


def undo_last_commit(table_dir: Path) -> None:
    """Delete a table's latest commit marker to simulate a crash just before the commit."""
    max(
        [*table_dir.glob("_journal/*.json")] or table_dir.glob("**/v*/_SUCCESS")
    ).unlink()


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash, so the stream replays that batch on restart."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink(missing_ok=True)
