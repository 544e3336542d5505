from pathlib import Path
from urllib.parse import urlparse

import pytest

from nightsky.plans import publish
from nightsky.sources.catalog import Catalog
from nightsky.sources.manifest import ConflictError
from nightsky.sources.scratch import materialize, temporary_tables
from tests.compare import to_sorted_tuples
from tests.rows import append_table_files, create_df

THREE_NIGHT_DETECTIONS = [{"nightid": nightid, "vmag": 1.0} for nightid in (1, 1, 2, 3)]


def reopen_catalog(catalog):
    return Catalog(catalog.spark, catalog.folder.path)


def read_stored_detections(catalog):
    return to_sorted_tuples(
        reopen_catalog(catalog).read("detections"), "foundid", "nightid", "vmag"
    )


@pytest.mark.parametrize("attached", [True, False])
def test_upsert_can_move_rows_between_partitions_and_empty_a_partition(
    spark, catalog, tmp_path, attached
):
    if attached:
        catalog.attach(
            append_table_files(tmp_path, detections=THREE_NIGHT_DETECTIONS),
            "detections",
        )
    else:
        catalog.append(
            "detections", create_df(spark, "detections", THREE_NIGHT_DETECTIONS)
        )
    before_df = catalog.read("detections")

    catalog.upsert(
        "detections",
        create_df(spark, "detections", [{"foundid": 3, "nightid": -4}, {"foundid": 5}]),
    )
    catalog.delete("detections", spark.range(1, 2).toDF("foundid"))

    assert read_stored_detections(catalog) == [
        (2, 1, 1),
        (3, -4, 18),
        (4, 3, 1),
        (5, 1, 18),
    ]
    assert before_df.count() == 4
    new_files = set(catalog.read("detections").inputFiles()) - set(
        before_df.inputFiles()
    )
    assert not any("nightid=3" in file for file in new_files)


def test_failed_transaction_rolls_back(spark, catalog):
    catalog.append("detections", create_df(spark, "detections", THREE_NIGHT_DETECTIONS))
    before = read_stored_detections(catalog)

    def fail():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"), catalog.transaction():
        catalog.replace("detections", create_df(spark, "detections", [{}]))
        assert (
            catalog.read("detections").count() == 1
            and read_stored_detections(catalog) == before
        )
        catalog.together(
            lambda: catalog.append("objects", create_df(spark, "objects", [{}])), fail
        )

    assert (
        read_stored_detections(catalog) == before
        and catalog.read("detections").count() == 4
    )
    assert catalog.is_empty("objects") and catalog.unused_folders() == []


def test_concurrent_commits_conflict_only_on_shared_tables(spark, catalog):
    unrelated_writer, writer, reader = (reopen_catalog(catalog) for _ in range(3))
    reader.read("objects")
    catalog.append("objects", create_df(spark, "objects", [{"objid": 1}]))

    unrelated_writer.append("nights", create_df(spark, "nights", [{}]))
    with pytest.raises(ConflictError, match="objects"):
        writer.append("objects", create_df(spark, "objects", [{"objid": 2}]))
    with pytest.raises(ConflictError, match="objects"):
        reader.append("detections", create_df(spark, "detections", [{}]))

    writer.refresh()
    writer.append("objects", create_df(spark, "objects", [{"objid": 3}]))
    assert to_sorted_tuples(writer.read("objects"), "objid") == [(1,), (3,)]
    assert writer.read("nights").count() == 1 and writer.unused_folders() == []


def test_append_conflicts_with_concurrently_published_snapshot(spark, catalog):
    stale_catalog = reopen_catalog(catalog)
    publish.publish_snapshot(catalog)
    with pytest.raises(ConflictError):
        stale_catalog.append(
            "detections", create_df(spark, "detections", THREE_NIGHT_DETECTIONS)
        )


def test_compaction_merges_partition_files_and_preserves_rows(spark, catalog):
    catalog.append("detections", create_df(spark, "detections", THREE_NIGHT_DETECTIONS))
    catalog.append("detections", create_df(spark, "detections", [{"foundid": 9}]))
    before = read_stored_detections(catalog)
    catalog.compact("detections")
    assert (
        read_stored_detections(catalog) == before
        and len(catalog.read("detections").inputFiles()) == 3
    )


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_dir = get_table_dir(materialize(spark.range(3)))
    with temporary_tables():
        temp_dir = get_table_dir(materialize(spark.range(3)))
        assert temp_dir.exists()
    assert retained_dir.exists() and not temp_dir.exists()
