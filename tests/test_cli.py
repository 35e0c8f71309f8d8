"""Tests for the CLI. The load and create commands are covered by the loading tests."""

from __future__ import annotations

import pytest

from careledger.cli import main
from careledger.jobs import JOBS
from careledger.sources.database import URL_SETTING
from careledger.sources.tables import read_table


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert capsys.readouterr().out.splitlines()[::2] == list(JOBS)


def test_sync_raises_without_database_url(spark, small_dir):
    with pytest.raises(ValueError, match=URL_SETTING):
        main(["sync", small_dir])
