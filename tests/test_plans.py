"""Durable outputs: snapshot, CSV round trips, extract, incremental refresh."""

import os
import shutil

import pytest
from breachboard.operators import cleaning, quality
from breachboard.plans import snapshot
from breachboard.sources.tables import read_model
from breachboard.sources.workspace import new_location
from tests.rowcompare import diff_rows


def test_snapshot_round_trip(spark, data_dir):
    raw = read_model(spark, str(data_dir / "odd"))
    snap = snapshot.build_clean_snapshot(spark, raw, new_location(spark, "t-snap"))
    want = cleaning.clean_model(raw)
    assert not diff_rows(snap.model.incidents.collect(), want.incidents.collect())
    assert not diff_rows(snap.model.organizations.collect(), want.organizations.collect())
    assert snap.foreign_keys.count() == 3
    assert snap.quarantine.count() == quality.quarantine_invalid_incidents(raw).count()
    years = [p for p in os.listdir(snap.location.removeprefix("file:") + "/incidents") if p.startswith("year=")]
    assert len(years) >= 6


def test_applications_share_complete_cleaned_tables(spark, data_dir, tmp_path):
    root = tmp_path / "tables"
    shutil.copytree(data_dir / "odd", root, copy_function=shutil.copyfile)
    root.chmod(0o755)
    first = snapshot.stored_clean_model(spark, str(root))
    # A new session has none of the settings that the first one found its copy by.
    assert snapshot.stored_clean_model(spark.newSession(), str(root)) == first
    assert snapshot.replaced_snapshots(spark, str(root)).count() == 0

    # An interrupted pass leaves tables without a record, and is never read.
    broken = f"{snapshot.lasting_root(spark)}/cleaned-interrupted"
    spark.range(1).write.mode("overwrite").parquet(f"{broken}/incidents")
    assert snapshot.stored_clean_model(spark.newSession(), str(root)) == first

    os.utime(root / "incidents.parquet", (1, 1))
    second = snapshot.stored_clean_model(spark, str(root))
    assert second != first
    assert [r.location for r in snapshot.replaced_snapshots(spark, str(root)).collect()] == [first]
