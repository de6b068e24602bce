"""A rerun reuses committed tables and returns the same rows; exports replace themselves."""

from __future__ import annotations

from ratingfx.plans import modelling, prepare
from ratingfx.plans.context import Workspace
from tests.conftest import data_dir


def test_rerun_reuses_committed_splits(spark):
    d = data_dir("sf0.001")
    first = prepare.build_modelling_splits(spark, d)
    ws = Workspace(spark, d)
    commits = ws.store._commits("splits")
    second = prepare.build_modelling_splits(spark, d)
    assert ws.store._commits("splits") == commits
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_export_replaces_the_table_whole(spark):
    d = data_dir("sf0.001")
    ws = Workspace(spark, d)
    a = modelling.export_final_effects(spark, d)
    versions = len(ws.store._commits("final_effects"))
    b = modelling.export_final_effects(spark, d)
    assert len(ws.store._commits("final_effects")) == versions + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
