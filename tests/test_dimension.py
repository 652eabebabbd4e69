"""Dimension maintenance: idempotent bootstrap and upsert, rejection rules, constraint reports."""

from __future__ import annotations

import datetime as dt
import os

import brute
from table_folders import data_dir
from tumbleweed.plans import dimensions
from tumbleweed.sources import tables

UPDATE_SCHEMA = "batch_id int, id int, type_name string, submitted_at timestamp"


def as_dict(df):
    return {r.id: r.type_name for r in df.collect()}


def test_shared_names_compare_exactly(spark):
    got = {r.type_name: (list(r.ids), r.n_ids) for r in dimensions.shared_type_names(spark, data_dir("0.001")).collect()}
    dim = tables.device_types(spark, data_dir("0.001")).collect()
    by_name = {}
    for r in dim:
        by_name.setdefault(r.type_name, []).append(r.id)
    assert got == {n: (sorted(ids), len(ids)) for n, ids in by_name.items() if len(ids) > 1}
