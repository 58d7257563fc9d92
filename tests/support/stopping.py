"""Fault injection helpers that interrupt a job mid-run."""

import pytest
from pyspark.errors import StreamingQueryException

from viatica.sinks.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def fail_on_table_write(monkeypatch, table):
    original_write = Warehouse._write

    def failing_write(self, name, df):
        if name == table:
            raise SimulatedCrash
        return original_write(self, name, df)

    monkeypatch.setattr(Warehouse, "_write", failing_write)


def run_until_second_batch(monkeypatch, run_job, after_commit):
    original_commit = Warehouse.commit

    def failing_commit(self, **progress):
        if after_commit or 1 not in progress.values():
            original_commit(self, **progress)
        if 1 in progress.values():
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "commit", failing_commit)
        run_job()
