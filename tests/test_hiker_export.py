"""Exports of hikers' logbooks: one folder for each hiker, with nobody else's data."""

import os
import re

import pytest
from summitry.plans.catalogue import hiker_data_export_query
from summitry.sources.tables import Tables
from tests.conftest import sf_dir


def test_hikers_asked_for_by_name(spark):
    root = sf_dir("sf0.001")
    every = hiker_data_export_query(spark, root).collect()
    some = sorted({r.user_id for r in every})[:2]
    asked = hiker_data_export_query(spark, root, [some[0].upper(), some[1], "nobody"]).collect()
    assert sorted(map(str, asked)) == sorted(str(r) for r in every if r.user_id in some)
