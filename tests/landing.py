"""Streaming test helpers for landing input files batch by batch and simulating crashes."""

import json
import time
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter

from tests import brute_force
from tests.market import TABLE_SCHEMAS, seconds_after_open, write_rows
from tickloom.streaming.feeds import FileFeed


class LandingZone:
    """A landing directory that tests fill batch by batch. Messages are written as JSON Lines, the rest as Parquet."""

    def __init__(self, base_dir: Path, table: str) -> None:
        self.folder = base_dir / table
        self.schema = TABLE_SCHEMAS[table]
        self.folder.mkdir()
        self.feed = FileFeed(str(self.folder))

    def land(self, rows: list[dict]) -> None:
        staging_path = self.folder / "_draft"
        if self.folder.name == "feed_messages":
            json_rows = (
                row
                | {"received_at": row["received_at"].isoformat(timespec="microseconds")}
                for row in rows
            )
            staging_path.write_text(
                "".join(f"{json.dumps(row)}\n" for row in json_rows)
            )
        else:
            write_rows(staging_path, rows, self.schema)
        staging_path.rename(self.folder / f"{time.time_ns()}.parquet")
        # Files are processed in order of modification time, which has limited resolution.
        time.sleep(0.02)

    def run_anew_for_each(
        self, batches: list[list[dict]], job: Callable[[FileFeed], DataFrame]
    ) -> DataFrame:
        for batch in batches:
            self.land(batch)
            result = job(self.feed)
        return result


def split_into_batches(
    rows: list[dict], sort_columns: list[str], num_batches: int = 3
) -> list[list[dict]]:
    """Sort the rows and split them at the worst-case boundaries: between rows with equal keys, such as duplicates."""
    rows = sorted(rows, key=lambda row: [row[name] for name in sort_columns])
    ties = [
        i
        for i, (a, b) in enumerate(pairwise(rows), start=1)
        if all(a[name] == b[name] for name in sort_columns)
    ]
    boundaries = [
        0,
        *(ties[len(ties) * i // num_batches] for i in range(1, num_batches)),
        len(rows),
    ]
    return [rows[start:end] for start, end in pairwise(boundaries)]


def compute_hot_swap_signals(
    feature_rows: list[dict], tables: dict, tie: str = "trading_symbol"
) -> list[dict]:
    return brute_force.compute_signals(
        feature_rows,
        tables["tree_models"],
        tables["sequence_models"],
        swap=True,
        tie=tie,
    )


def make_ticks(tick_ids: range, token: int = 9) -> list[dict]:
    return [
        {
            "tick_id": n,
            "instrument_token": token,
            "received_at": seconds_after_open(n),
            "last_price": 1.0,
        }
        for n in tick_ids
    ]


def run_with_crash_and_restart(
    job, landing_zone, batches, monkeypatch, crash_path_suffix: str
) -> DataFrame:
    """Run ``job`` on the first of two batches, crash it right after a write in the second, then restart it."""
    original_write = DataFrameWriter.parquet

    def write_and_crash(writer, path):
        original_write(writer, path)
        if path.endswith(crash_path_suffix):
            raise OSError("power cut")

    landing_zone.run_anew_for_each(batches[:1], job)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_crash)
        landing_zone.run_anew_for_each(batches[1:], job)
    return job(landing_zone.feed)
