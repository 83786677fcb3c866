"""Model training checked by held-out accuracy and exact reloads; streams by
their whole-feed results and by rerunning over the same input."""

from __future__ import annotations

import functools
import math
import os
import time
from readmitkit.session import path_in, workspace_dir
from readmitkit.streaming import kpis, revisions


def test_kpi_stream_rerun_is_stable(spark, sf_small):
    first = kpis.stream_readmission_kpis(spark, sf_small).collect()
    again = kpis.stream_readmission_kpis(spark, sf_small).collect()
    assert first == again and first[0]["total_encounters"] > 0


def test_revision_stream_sets_aside_unknowns(spark, sf_medium):
    current = revisions.apply_encounter_revisions(spark, sf_medium)
    folder = path_in(workspace_dir(spark, sf_medium), "streams", "revisions")
    unknown = spark.read.parquet(path_in(folder, "unknown_encounters"))
    known_ids = spark.read.parquet(os.path.join(sf_medium, "encounters.parquet")).select("encounter_id")
    assert unknown.join(known_ids, "encounter_id", "left_semi").count() == 0
    assert current.groupBy("encounter_id").count().where("count > 1").count() == 0


def test_hourly_counts_do_not_depend_on_the_session_time_zone(spark, sf_small, tmp_path):
    from oracle import assert_same
    from readmitkit.session import WORKSPACE_CONF
    previous_tz = spark.conf.get("spark.sql.session.timeZone")
    previous_ws = spark.conf.get(WORKSPACE_CONF, None)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set(WORKSPACE_CONF, str(tmp_path))
        assert_same(revisions.revision_counts_hourly(spark, sf_small), sf_small,
                    revisions.REVISION_COUNTS_HOURLY_SQL)
        assert_same(revisions.late_revisions(spark, sf_small), sf_small, revisions.LATE_REVISIONS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous_tz)
        if previous_ws is None:
            spark.conf.unset(WORKSPACE_CONF)
        else:
            spark.conf.set(WORKSPACE_CONF, previous_ws)
