"""Argument checks of the command-line front end, and one update run."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from belated import cli, schemas
from belated.sources.tables import read_parquet
from tests.fixtures import feature_fixture


def test_end_defaults_to_start():
    args = cli.parse(["feature", "update", "2024-03-01", "--events", "e", "--store", "s", "--published", "p"])
    assert args.start == args.end == dt.date(2024, 3, 1)


@pytest.mark.parametrize("argv", [
    ["feature", "update", "2024-03-02", "2024-03-01"],
    ["feature", "update", "2024-3-1"],
    ["feature", "update", "2024-02-30"],
    ["users", "init"],
    ["user", "refresh", "2024-03-01"],
])
def test_bad_arguments_stop_before_spark(argv):
    with pytest.raises(SystemExit):
        cli.parse([*argv, "--events", "e", "--store", "s", "--published", "p"])


def test_update_runs(spark):
    work = tempfile.mkdtemp(prefix="belated-cli-")
    feature_fixture(spark).write.parquet(f"{work}/events")
    assert cli.main(["feature", "update", "2024-01-09", "2024-02-10", "--events", f"{work}/events",
                     "--store", f"{work}/store", "--published", f"{work}/published"]) == 0
    assert read_parquet(spark, f"{work}/published", schemas.EVENT_COUNT).count() == 32
