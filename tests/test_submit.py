"""The batch jobs by name, each in a process of its own as a scheduler runs them."""

import os
import subprocess
import sys

import pytest

from cauce import submit
from tests.oracle import duck


def _run(*args):
    root = os.path.dirname(os.path.dirname(submit.__file__))
    env = {**os.environ, "PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    return subprocess.run([sys.executable, submit.__file__, *args], env=env, capture_output=True, text=True, timeout=300)


def test_landing_preview_and_export_run_by_name(data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    rows = duck(base, "SELECT count(*) AS n FROM sensor_messages WHERE topic = 'sensores'")["n"][0]
    assert _run("land-raw", "--tables", base, "--bucket", str(tmp_path)).returncode == 0
    shown = _run("preview-landed", "--bucket", str(tmp_path), "--rows", "3")
    assert shown.returncode == 0 and f'"rows": {rows}' in shown.stdout
    assert _run("kafka-to-csv", "--tables", base, "--output", str(tmp_path / "out.csv")).returncode == 0
    assert (tmp_path / "out.csv").read_text().startswith("id,dispositivo,temperatura,humedad,fecha\n")
    assert _run("preview-table", "--tables", base).returncode == 0


def test_a_copy_is_audited_by_name(data_root, tmp_path):
    base, lake = os.path.join(data_root, "odd"), str(tmp_path / "lake")
    rows = duck(base, "SELECT count(*) AS n FROM sensor_readings")["n"][0]
    missing = _run("audit-copy", "--tables", base, "--lake", lake)
    assert missing.returncode == 0 and f"|missing|{rows:5d}|" in missing.stdout
    assert _run("copy-table", "--tables", base, "--lake", lake).returncode == 0
    agreed = _run("audit-copy", "--tables", base, "--lake", lake)
    assert agreed.returncode == 0 and "missing" not in agreed.stdout


def test_a_failed_job_exits_with_an_error(tmp_path):
    assert _run("preview-landed", "--bucket", str(tmp_path)).returncode != 0


def test_missing_arguments_are_named(capsys):
    with pytest.raises(SystemExit):
        submit.parse(["table-to-kafka", "--tables", "x"])
    assert "--bootstrap-servers" in capsys.readouterr().err
