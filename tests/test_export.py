"""Tests for billing file contents and recovery from an interruption at each export step."""

import re

import pytest

from tests.builders import make_pending_sms, staged, write_tables
from tollbook.operators import queries as views
from tollbook.plans import queries
from tollbook.plans.export import export_backlog, validate_backlog
from tollbook.settings import Settings


def test_batch_views_with_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(views, "DEFAULTS", Settings(records_per_file=2))
    pool = [staged(9), make_pending_sms(7, segments=3), staged(5, bn=None), staged(3)]
    folder = write_tables(tmp_path, cdr_pool=pool)
    assert sorted(views.next_batch(spark, folder).collect()) == [(3, 1, 1), (7, 3, 2)]
    assert sorted(views.record_batches(spark, folder).collect()) == [
        (3, 0),
        (7, 0),
        (9, 1),
    ]
    assert sorted(views.backlog_manifest(spark, folder).collect()) == [
        (0, 3, 7, 2, 4, "cdr_3_2.txt"),
        (1, 9, 9, 1, 1, "cdr_9_1.txt"),
    ]
