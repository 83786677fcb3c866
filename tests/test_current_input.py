"""Jobs follow their current input, state survives restarts, and odd files don't stop an ingest."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from readmitkit.plans import eda, quality
from readmitkit.sources.sinks import replace_table


def test_reports_follow_a_changed_input(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/encounters.parquet")
    folder = str(tmp_path / "tables")
    raw.write.parquet(f"{folder}/encounters.parquet")
    before = sum(r["cnt"] for r in quality.check_target_balance(spark, folder).collect())
    raw.where("patient_nbr % 4 = 0").write.mode("overwrite").parquet(f"{folder}/encounters.parquet")
    after = sum(r["cnt"] for r in quality.check_target_balance(spark, folder).collect())
    assert 0 < after < before
    assert sum(r["count"] for r in eda.class_counts(spark, folder).collect()) == after


def test_separate_processes_share_a_workspace(tmp_path):
    code = ("import sys; from readmitkit.session import build_session, workspace_dir;"
            "s = build_session('local[1]', extra={'spark.checkpoint.dir': sys.argv[1]});"
            "print('FOLDER', workspace_dir(s, 'file:///data/tables'))")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = set()
    for place in ("a", "b"):
        (tmp_path / place).mkdir()
        out = subprocess.run([sys.executable, "-c", code, str(tmp_path / "shared")], cwd=tmp_path / place,
                             env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, check=True)
        found.add(out.stdout.split("FOLDER")[1].strip())
    assert len(found) == 1
