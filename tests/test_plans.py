"""Tests for the physical plan properties that affect performance on a large archive."""

import re
import threading

import pytest

from nightsky.plans import images, ingest
from nightsky.plans.scope import Scope
from nightsky.queries import brightness, report
from nightsky.session import apply_defaults, run_concurrently
from tests.rows import MIDNIGHT_JD, image, append_table_files, make_point_source


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    plan = plan_of(report.outburst_candidates(spark, data_dir))
    assert "GreaterThanOrEqual(ostat,3.0)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "foundid:bigint,objid:bigint,nightid:bigint",
        "foundid:bigint,ostat:double",
        "objid:bigint,desg:string",
    }


def test_top_five_applies_partial_window_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(report.brightest_comets(spark, data_dir))
    )


def test_report_plan_has_no_python_udf_nested_loop_join_or_single_partition(
    spark, data_dir, plan_of
):
    assert not re.search(
        "Python|NestedLoop|SinglePartition",
        plan_of(report.summary_text(spark, data_dir)),
    )


@pytest.fixture
def three_nights(catalog, tmp_path):
    input_dir = append_table_files(
        tmp_path,
        objects=[{"desg": "1P"}],
        nights=[{"nightid": 2}],
        detections=[
            {"nightid": nightid, "obsjd": MIDNIGHT_JD - days_ago}
            for nightid, days_ago in ((1, 700), (2, 0), (3, 14), (3, 1))
        ],
        photometry=[{"foundid": foundid, "mag": 19.0} for foundid in (1, 3, 4)],
        cutouts=[image(make_point_source(1000))] * 2,
    )
    ingest.import_tables(catalog, input_dir, ["cutouts"])
    return catalog


def test_target_filter_is_pushed_down_to_scan(three_nights, plan_of):
    assert "EqualTo(objid,1)" in plan_of(
        Scope.of(three_nights, ["1P"]).read(three_nights, "detections")
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [(report.uncertainty_history, 1.2), (brightness.lightcurve_export, 3)],
)
def test_skew_handling_adds_no_shuffle_overhead_for_unskewed_keys(
    spark, data_dir, activity, query, most
):
    with activity() as metrics:
        n_rows = query(spark, data_dir).toArrow().num_rows
    assert n_rows <= metrics.rows_shuffled <= most * n_rows


def test_list_pending_work_does_not_read_pixels(three_nights, plan_of):
    assert "pixels" not in plan_of(images.list_pending_work(three_nights))


def test_apply_defaults_preserves_existing_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    assert (
        apply_defaults(session).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )


def test_queries_do_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    report.brightest_comets(session, data_dir)
    brightness.lightcurve_export(session, data_dir, ["no such comet"])
    assert session.conf.getAll == conf_before


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def run_step(suffix):
        sc.setLocalProperty("step", sc.getLocalProperty("step") + suffix)
        barrier.wait()
        return sc.getLocalProperty("step")

    sc.setLocalProperty("step", "run-")
    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "run-a",
        "run-b",
    ]
