"""Governance jobs against DuckDB statements, plus the path rules and merge on small built rows."""

import datetime
import os

import pytest

from cauce.operators import governance as gov
from cauce.plans import governance_jobs as gj
from tests.oracle import assert_same, duck

CASES = [
    (gj.sprint_state_domain_check, gj.SPRINT_STATE_DOMAIN_CHECK_SQL),
    (gj.alert_severity_domain_check, gj.ALERT_SEVERITY_DOMAIN_CHECK_SQL),
    (gj.alert_severity_normalise, gj.ALERT_SEVERITY_NORMALISE_SQL),
    (gj.alert_severity_routing, gj.ALERT_SEVERITY_ROUTING_SQL),
    (gj.agent_event_first_per_key, gj.AGENT_EVENT_FIRST_PER_KEY_SQL),
    (gj.sprint_planning_gate, gj.SPRINT_PLANNING_GATE_SQL),
    (gj.staged_secret_paths, gj.STAGED_SECRET_PATHS_SQL),
    (gj.staged_placeholder_warnings, gj.STAGED_PLACEHOLDER_WARNINGS_SQL),
    (gj.commit_gate, gj.COMMIT_GATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base, sql))


def test_secret_rules_on_edge_paths(spark):
    paths = [
        (".env", "env_file"),
        ("a/.env", None),
        (".env.template", None),
        ("a/x.pem", "crypto_key"),
        ("gcp/app_credentials.json", "oauth_credential"),
        ("client_secret_123.json", "oauth_credential"),
        ("Keys/Deploy.KEY", None),
        ("deep/dir/server.key", "crypto_key"),
        ("notes/.envrc", None),
    ]
    # Made-up staged paths for the test.
    staged = spark.createDataFrame([(1, p, "") for p, _ in paths], "commit_id bigint, path string, body string")
    got = {r["path"]: r["rule"] for r in gov.secret_paths(staged).collect()}
    assert got == {p: rule for p, rule in paths if rule}


def test_placeholder_mark_is_exact_and_template_exempt(spark):
    rows = [
        (1, "config/app.yml", "token: CHANGEME_TOKEN", True),
        (1, "config/b.yml", "token: changeme_token", False),
        (1, "config/c.yml", "token: CHANGEME token", False),
        (1, ".env.template", "KEY=CHANGEME_KEY", False),
        (1, "x/.envXtemplate.bak", "KEY=CHANGEME_KEY", False),
        (2, "config/d.yml", None, False),
    ]
    # Made-up file bodies for the test.
    staged = spark.createDataFrame([r[:3] for r in rows], "commit_id bigint, path string, body string")
    got = {(r["commit_id"], r["path"]) for r in gov.placeholder_warnings(staged).collect()}
    assert got == {(r[0], r[1]) for r in rows if r[3]}
    gate = {r["commit_id"]: (r["n_files"], r["n_blocked"], r["n_warned"], r["blocked"]) for r in gov.commit_gate(staged).collect()}
    assert gate == {1: (5, 0, 1, False), 2: (1, 0, 0, False)}


def test_planning_gate_counts_only_exact_retro_state(spark):
    rows = [
        (1, "t1", "Sprint-1", "retrospectiva_completada"),
        (2, "t1", "Sprint-2", "activo"),
        (3, "t1", "Sprint-3", "planificado"),
        (4, "t2", "Sprint-1", "Retrospectiva_completada"),
        (5, "t2", "Sprint-2", "planificado"),
        (6, "t2", "Sprint-2", "retrospectiva_completada"),
        (7, "t2", "Sprint-3", None),
        (8, "t3", "sprint-x", "activo"),
    ]
    sprints = spark.createDataFrame(rows, "sprint_key bigint, team string, sprint_id string, estado string")
    got = {r["sprint_key"]: r["allowed"] for r in gov.planning_gate(sprints).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: False, 6: False, 7: True, 8: False}


def test_merge_skips_present_keys_and_copies(spark, scratch):
    t = datetime.datetime(2025, 1, 1)
    schema = "event_key bigint, agente string, tipo string, descripcion string, referencia_id bigint, logged_at timestamp"
    log = spark.createDataFrame([(1, "a", "k", "d", 10, t), (2, "a", "k", "d", None, t)], schema)
    log.write.parquet(f"{scratch}/log")
    batch = spark.createDataFrame(
        [
            (3, "a", "k", "d", 10, t),  # key already logged
            (4, "a", "k", "d", 11, t + datetime.timedelta(hours=1)),
            (5, "a", "k", "d", 11, t),  # earlier of key 11: wins
            (2, "a", "k", "d", None, t),  # exact copy of a logged row
            (6, "a", "k", "d", None, t),
            (6, "a", "k", "d", None, t),  # exact copy within the batch
        ],
        schema,
    )
    after = gj.merge_insert_if_absent(spark, f"{scratch}/log", batch)
    assert sorted(r["event_key"] for r in after.collect()) == [1, 2, 5, 6]
    again = gj.merge_insert_if_absent(spark, f"{scratch}/log", batch)
    assert sorted(r["event_key"] for r in again.collect()) == [1, 2, 5, 6]
