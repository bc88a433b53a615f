"""Governance jobs over sprints, risk alerts, the agent event log and staged files.

Each job takes the folder holding the tables and returns its result DataFrame;
jobs with side outputs write them to the folders they are given (or fresh
folders under the session's output root). The ``*_SQL`` constants state the
results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cauce.functions.path_rules import PLACEHOLDER_EXEMPT_PATH, PLACEHOLDER_MARK, SECRET_PATH_RULES
from cauce.operators import governance as gov
from cauce.plans.common import report
from cauce.session import default_output
from cauce.sources.files import append_parquet
from cauce.sources.tables import read_table


def _quoted(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


# ---------------------------------------------------------------- domains

def sprint_state_domain_check(spark: SparkSession, base: str) -> DataFrame:
    return gov.domain_violations(read_table(spark, base, "sprints"), "estado", gov.SPRINT_STATES)


SPRINT_STATE_DOMAIN_CHECK_SQL = f"""
SELECT estado, count(*) AS n FROM sprints
WHERE estado IS NOT NULL AND estado NOT IN ({_quoted(gov.SPRINT_STATES)}) GROUP BY estado
"""


def alert_severity_domain_check(spark: SparkSession, base: str) -> DataFrame:
    return gov.domain_violations(read_table(spark, base, "risk_alerts"), "severidad", gov.ALERT_SEVERITIES)


ALERT_SEVERITY_DOMAIN_CHECK_SQL = f"""
SELECT severidad, count(*) AS n FROM risk_alerts
WHERE severidad IS NOT NULL AND severidad NOT IN ({_quoted(gov.ALERT_SEVERITIES)}) GROUP BY severidad
"""

# Severity normalisation in DuckDB: outer white space removed, lower case.
_NORMALISED_SEVERITY_SQL = "lower(regexp_replace(severidad, '^\\s+|\\s+$', '', 'g'))"


def alert_severity_normalise(spark: SparkSession, base: str) -> DataFrame:
    return gov.with_normalised_severity(read_table(spark, base, "risk_alerts"))


ALERT_SEVERITY_NORMALISE_SQL = f"""
SELECT alert_id, severidad AS severidad_raw, {_NORMALISED_SEVERITY_SQL} AS severidad,
  {_NORMALISED_SEVERITY_SQL} IN ({_quoted(gov.ALERT_SEVERITIES)}) AS in_domain
FROM risk_alerts
"""


def alert_severity_routing(
    spark: SparkSession, base: str, alerts_out: str | None = None, review_out: str | None = None
) -> DataFrame:
    """Append every alert to the alerts folder and the high and critical ones to the review folder.

    Returns the rows sent to review, read back from what was written.
    """
    alerts = read_table(spark, base, "risk_alerts")
    alerts_out = alerts_out or default_output(spark, "alerts")
    review_out = review_out or default_output(spark, "alerts_review")
    append_parquet(alerts, alerts_out)
    append_parquet(gov.review_alerts(alerts), review_out)
    report("alert_severity_routing", alerts=alerts_out, review=review_out)
    return spark.read.parquet(review_out)


ALERT_SEVERITY_ROUTING_SQL = f"""
SELECT alert_id, agente, tipo, descripcion, {_NORMALISED_SEVERITY_SQL} AS severidad, sprint_key, feature_slug, created_at
FROM risk_alerts WHERE {_NORMALISED_SEVERITY_SQL} IN ({_quoted(gov.REVIEW_SEVERITIES)})
"""


def risk_alert_assessments(spark: SparkSession, base: str, unassessed_out: str | None = None) -> DataFrame:
    """First assessment of every high or critical alert; those without one are also written to a table of their own."""
    found = gov.alert_assessments(read_table(spark, base, "risk_alerts"), read_table(spark, base, "agent_events"))
    unassessed_out = unassessed_out or default_output(spark, "alerts_unassessed")
    found.where("assessed_at IS NULL").write.mode("errorifexists").parquet(unassessed_out)
    report("risk_alert_assessments", unassessed=unassessed_out)
    return found


RISK_ALERT_ASSESSMENTS_SQL = f"""
SELECT *, (epoch_us(assessed_at) - epoch_us(created_at)) // 1000000 AS wait_seconds FROM (
  SELECT a.alert_id, a.severidad, a.sprint_key, a.created_at, min(e.logged_at) AS assessed_at
  FROM ({ALERT_SEVERITY_ROUTING_SQL}) a
  LEFT JOIN agent_events e ON e.referencia_id = a.alert_id AND e.tipo = 'riesgo_evaluado' AND e.logged_at >= a.created_at
  GROUP BY a.alert_id, a.severidad, a.sprint_key, a.created_at)
"""


# ---------------------------------------------------------------- agent log

def agent_event_first_per_key(spark: SparkSession, base: str) -> DataFrame:
    return gov.first_per_key(read_table(spark, base, "agent_events"))


AGENT_EVENT_FIRST_PER_KEY_SQL = """
SELECT event_key, agente, tipo, descripcion, referencia_id, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY agente, tipo, referencia_id ORDER BY logged_at, event_key) AS rn
  FROM agent_events WHERE agente IS NOT NULL AND tipo IS NOT NULL AND referencia_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT event_key, agente, tipo, descripcion, referencia_id, logged_at
FROM agent_events WHERE agente IS NULL OR tipo IS NULL OR referencia_id IS NULL
"""


def merge_insert_if_absent(spark: SparkSession, log_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into the agent log folder: insert events whose key is absent, never touch existing rows.

    The inserts are appended as new files, so a failed run leaves the log as it
    was, and merging the same batch again inserts nothing. Returns the log after the merge.
    """
    log = spark.read.parquet(log_path)
    inserts = gov.rows_to_insert(log, batch)
    # The inserts are computed from the log before it changes: write them aside first,
    # then append, so the append never reads the folder it writes to.
    staged_path = default_output(spark, "agent_log_inserts")
    inserts.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    append_parquet(staged, log_path)
    report("agent_event_insert_if_absent", log=log_path, inserted=staged.count())
    return spark.read.parquet(log_path)


# ---------------------------------------------------------------- sprints

def sprint_planning_gate(spark: SparkSession, base: str) -> DataFrame:
    return gov.planning_gate(read_table(spark, base, "sprints"))


SPRINT_PLANNING_GATE_SQL = f"""
WITH s AS (SELECT *, TRY_CAST(regexp_extract(sprint_id, 'Sprint-([0-9]+)', 1) AS BIGINT) AS num FROM sprints)
SELECT sprint_key, team, sprint_id,
  coalesce(num = 1 OR EXISTS (SELECT 1 FROM s p WHERE p.team = s.team AND p.num = s.num - 1 AND p.estado = '{gov.RETRO_DONE}'), false) AS allowed
FROM s
"""


# ---------------------------------------------------------------- staged files

def staged_secret_paths(spark: SparkSession, base: str) -> DataFrame:
    return gov.secret_paths(read_table(spark, base, "staged_files"))


def _glob_any(patterns: tuple[str, ...]) -> str:
    return " OR ".join(f"path GLOB '{p}'" for p in patterns)


# DuckDB form of the secret-path rules: first matching rule wins.
_SECRET_RULE_SQL = "CASE " + " ".join(
    f"WHEN {_glob_any(patterns)} THEN '{name}'" for name, patterns in SECRET_PATH_RULES
) + " END"

STAGED_SECRET_PATHS_SQL = f"""
SELECT commit_id, path, rule FROM (SELECT commit_id, path, {_SECRET_RULE_SQL} AS rule FROM staged_files) WHERE rule IS NOT NULL
"""


def staged_placeholder_warnings(spark: SparkSession, base: str) -> DataFrame:
    return gov.placeholder_warnings(read_table(spark, base, "staged_files"))


_WARNED_SQL = f"(strpos(body, '{PLACEHOLDER_MARK}') > 0 AND NOT regexp_matches(path, '{PLACEHOLDER_EXEMPT_PATH}'))"

STAGED_PLACEHOLDER_WARNINGS_SQL = f"""
SELECT commit_id, path FROM staged_files WHERE coalesce({_WARNED_SQL}, false)
"""


def commit_gate(spark: SparkSession, base: str) -> DataFrame:
    return gov.commit_gate(read_table(spark, base, "staged_files"))


COMMIT_GATE_SQL = f"""
SELECT commit_id, count(*) AS n_files, count(*) FILTER (WHERE ({_SECRET_RULE_SQL}) IS NOT NULL) AS n_blocked,
  count(*) FILTER (WHERE coalesce({_WARNED_SQL}, false)) AS n_warned,
  count(*) FILTER (WHERE ({_SECRET_RULE_SQL}) IS NOT NULL) > 0 AS blocked
FROM staged_files GROUP BY commit_id
"""
