"""Tests for the published site's output, as read by consumers that do not use this library."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from nightsky.plans import cleanup, publish
from nightsky.plans.scope import Scope
from nightsky.sources.catalog import Backlog
from nightsky.sources.folder import Folder
from tests.compare import to_sorted_tuples
from tests.rows import DATE, image, append_table_files, make_point_source, create_df

THREE_NIGHT_DETECTIONS = [
    {"nightid": nightid, "objid": objid}
    for nightid, objid in ((1, 1), (1, 2), (2, 2), (3, 1))
]


def read_sorted_rows(path, *columns):
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


@pytest.fixture
def archive(catalog, tmp_path):
    tables = {
        "nights": [{}],
        "objects": [{"desg": "1P"}],
        "detections": THREE_NIGHT_DETECTIONS,
        "photometry": [{"mag": 17.0, "ostat": 4.0}],
        "cutouts": [image(make_point_source(10))] * 4,
    }
    catalog.attach(append_table_files(tmp_path, **tables), *tables)
    return catalog


def test_republishing_removes_stale_data(archive, tmp_path):
    site_dir = tmp_path / "web"
    publish.publish_site(archive, str(site_dir))
    assert read_sorted_rows(site_dir / "previews", "nightid", "objid") == [
        (1, 1),
        (1, 2),
        (2, 2),
        (3, 1),
    ]

    cleanup.clean_detections(archive, Scope([2]))
    publish.publish_site(archive)
    assert (
        read_sorted_rows(site_dir / "snapshot", "nightid", "objid")
        == read_sorted_rows(site_dir / "previews", "nightid", "objid")
        == [(1, 1), (3, 1)]
    )
    assert read_sorted_rows(site_dir / "sky_galactic", "nightid", "n_detections") == [
        (1, 1),
        (3, 1),
    ]

    files_before = set(site_dir.rglob("*"))
    publish.publish_site(archive, str(site_dir))
    assert set(site_dir.rglob("*")) == files_before

    publish.publish_site(archive, str(tmp_path / "mirror"))
    assert read_sorted_rows(tmp_path / "mirror" / "snapshot", "foundid") == [(1,), (4,)]


def test_publish_night_overwrites_only_that_partition(archive, tmp_path):
    publish.publish_site(archive, str(tmp_path / "web"))
    files_before = set((tmp_path / "web").glob("[a-z]*/*/*.parquet"))
    targets_df = publish.publish_night(archive, DATE)
    gray_levels = [0] * 12 + [255] + [0] * 12
    assert to_sorted_tuples(targets_df) == [
        (1, "r", "1P", 1, 18, 17, 4, 1, gray_levels),
        (2, "r", None, 1, 18, None, None, 1, gray_levels),
    ]
    assert {file.parent.name for file in files_before if not file.exists()} == {
        "nightid=1"
    }


def test_snapshot_is_unaffected_by_failed_or_killed_builds(catalog, tmp_path):
    catalog.attach(
        append_table_files(tmp_path, detections=THREE_NIGHT_DETECTIONS), "detections"
    )
    publish.publish_snapshot(catalog)
    orphaned_build_dir = f"{catalog.site.folder.path}/_builds/snapshot-killed"
    catalog.site.read("snapshot").write.partitionBy("nightid").parquet(
        orphaned_build_dir
    )

    # This input file is deliberately corrupted for the test.
    (tmp_path / "photometry.parquet").write_bytes(b"not parquet")
    catalog.attach(str(tmp_path), "photometry")
    with pytest.raises(Exception, match="photometry"):
        publish.publish_snapshot(catalog)

    assert len(read_sorted_rows(f"{catalog.site.folder.path}/snapshot", "foundid")) == 4
    assert catalog.unused_folders() == [orphaned_build_dir]


def test_failed_swap_rolls_back_to_published_snapshot(archive, monkeypatch):
    publish.publish_snapshot(archive)
    original_move_to = Folder.move_to
    monkeypatch.setattr(
        Folder,
        "move_to",
        lambda src, dst: 1 / 0 if "_builds" in src.path else original_move_to(src, dst),
    )
    with pytest.raises(ZeroDivisionError):
        publish.publish_snapshot(archive)
    assert archive.site.read("snapshot").count() == 4


def test_snapshot_refresh_rebuilds_only_changed_partitions(spark, catalog):
    def refresh_and_read_snapshot():
        publish.refresh_site(catalog, Backlog.SNAPSHOT)
        return catalog.site.read("snapshot")

    catalog.append("detections", create_df(spark, "detections", THREE_NIGHT_DETECTIONS))
    files_before = set(refresh_and_read_snapshot().inputFiles())

    catalog.delete("detections", spark.range(3, 4).toDF("foundid"))
    photometry_df = create_df(spark, "photometry", [{"foundid": 4, "mag": 9.0}])
    catalog.append("photometry", photometry_df.withColumn("nightid", lit(3)))

    assert to_sorted_tuples(refresh_and_read_snapshot(), "foundid", "mag") == [
        (1, None),
        (2, None),
        (4, 9),
    ]
    (unchanged_file,) = files_before & set(refresh_and_read_snapshot().inputFiles())
    assert "nightid=1" in unchanged_file
    assert catalog.nights_due(Backlog.SNAPSHOT) == []

    catalog.replace("objects", create_df(spark, "objects", [{"desg": "1P"}]))
    assert to_sorted_tuples(refresh_and_read_snapshot(), "desg") == [
        (None,),
        ("1P",),
        ("1P",),
    ]
