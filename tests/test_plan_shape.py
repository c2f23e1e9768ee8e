"""Physical plans keep their scale properties: pushed filters, pruned columns, no single task."""

import os

import pytest

from botwatch.plans import clicks, store, topic
from tests.conftest import data_root


def plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [clicks.batch_bot_detection_windowed, clicks.batch_bot_detection_sessions,
                                 clicks.click_span, clicks.bot_traffic_by_minute, clicks.detector_agreement])
def test_detectors_push_filters_and_never_gather(spark, tables, capsys, job):
    text = plan_text(job(spark, tables), capsys)
    assert "PushedFilters: [IsNotNull(ip), IsNotNull(event_time)" in text
    assert "SinglePartition" not in text


def test_per_second_scan_reads_two_columns(spark, tables, capsys):
    text = plan_text(clicks.per_second_click_counts(spark, tables), capsys)
    assert "ReadSchema: struct<ip:string,event_time:bigint>" in text


def test_history_lookup_pushes_the_address(spark, tables, capsys):
    text = plan_text(store.store_ip_history(spark, tables), capsys)
    assert "EqualTo(ip,203.0.113.77)" in text


def test_lateness_running_maximum_is_split(spark, tables, capsys):
    text = plan_text(topic.lateness_profile(spark, tables), capsys)
    assert "hashpartitioning(_sec" in text
