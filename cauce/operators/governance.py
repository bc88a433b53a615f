"""Checks on the team's working records: state domains, alert routing, the agent log's unique rule,
sprint planning order and the commit gate for staged files.

All of them are grouped aggregates, semi joins and filters: each combines map-side
or joins on a small derived key set, so no group is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.functions.coerce import normalise_label
from cauce.functions.path_rules import placeholder_warning, secret_rule

# Allowed sprint states, in lifecycle order.
SPRINT_STATES = ("planificado", "activo", "cerrado", "retrospectiva_completada")
# State a sprint must reach before the team's next sprint may be planned.
RETRO_DONE = "retrospectiva_completada"
# Allowed alert severities, lowest first; the last two go to formal review.
ALERT_SEVERITIES = ("baja", "media", "alta", "critica")
REVIEW_SEVERITIES = ("alta", "critica")
# Unique rule of the agent log.
AGENT_EVENT_KEY = ("agente", "tipo", "referencia_id")


def domain_violations(df: DataFrame, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Each non-null value outside ``allowed`` (exact text) with its row count; nulls pass as under a SQL check."""
    value = F.col(column)
    return df.where(value.isNotNull() & ~value.isin(*allowed)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def normalised_severity(raw: Column) -> Column:
    return normalise_label(raw)


def with_normalised_severity(alerts: DataFrame) -> DataFrame:
    """alert_id, the raw text, its normalised form and whether that form is in the domain (null for null)."""
    level = normalised_severity(F.col("severidad"))
    return alerts.select(
        "alert_id",
        F.col("severidad").alias("severidad_raw"),
        level.alias("severidad"),
        F.when(level.isNotNull(), level.isin(*ALERT_SEVERITIES)).alias("in_domain"),
    )


def review_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts whose normalised severity is high or critical, columns unchanged but severity normalised."""
    level = normalised_severity(F.col("severidad"))
    return alerts.withColumn("severidad", level).where(F.col("severidad").isin(*REVIEW_SEVERITIES))


def alert_assessments(alerts: DataFrame, events: DataFrame, kind: str = "riesgo_evaluado") -> DataFrame:
    """One row per high or critical alert with its first formal assessment, if any, and how long that took.

    An assessment is an event of ``kind`` that refers to the alert and is no earlier.
    Only its earliest time counts, so repeated events and copies of log rows change nothing.
    ``wait_seconds`` are whole seconds.
    """
    due = review_alerts(alerts).select("alert_id", "severidad", "sprint_key", "created_at")
    logged = events.where(F.col("tipo") == F.lit(kind)).select(F.col("referencia_id").alias("_ref"), "logged_at")
    joined = due.join(logged, (F.col("alert_id") == F.col("_ref")) & (F.col("logged_at") >= F.col("created_at")), "left")
    first = joined.groupBy(*due.columns).agg(F.min("logged_at").alias("assessed_at"))
    waited = F.floor((F.unix_micros("assessed_at") - F.unix_micros("created_at")) / F.lit(1_000_000)).cast("long")
    return first.withColumn("wait_seconds", waited)


def _key_complete(key: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return cond


def first_per_key(events: DataFrame, key: tuple[str, ...] = AGENT_EVENT_KEY, order: tuple[str, ...] = ("logged_at", "event_key")) -> DataFrame:
    """One row per complete key (earliest by ``order``); rows with a null key part all kept, exact copies once.

    A null key part never conflicts, as under a SQL unique index. Both branches
    are aggregates that combine map-side, so a heavy key is reduced before the shuffle.
    """
    columns = events.columns
    keyed = events.where(_key_complete(key))
    best = keyed.groupBy(*key).agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_b"))
    kept = best.select(*[F.col(f"_b.{c}").alias(c) for c in columns])
    loose = events.where(~_key_complete(key)).dropDuplicates(columns)
    return kept.unionByName(loose)


def rows_to_insert(target: DataFrame, batch: DataFrame, key: tuple[str, ...] = AGENT_EVENT_KEY) -> DataFrame:
    """Batch rows the log lacks: first of their key in the batch and key absent from the target.

    Rows with a null key part are inserted unless an exact copy is already there,
    so merging the same batch twice inserts nothing the second time.
    """
    candidates = first_per_key(batch, key)
    complete = _key_complete(key)
    keyed = candidates.where(complete).join(target.where(complete).select(*key).distinct(), list(key), "left_anti")
    present = target.where(~complete).select(*[F.col(c).alias(f"_t_{c}") for c in candidates.columns])
    same_row = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in candidates.columns]
    loose = candidates.where(~complete).join(present, same_row, "left_anti")
    return keyed.unionByName(loose).select(*batch.columns)


def sprint_number(sprint_id: Column) -> Column:
    """The digits after 'Sprint-' as a number; null when absent or too long."""
    return F.regexp_extract(sprint_id, r"Sprint-([0-9]+)", 1).try_cast("long")


def planning_gate(sprints: DataFrame) -> DataFrame:
    """Per sprint row: allowed when it is sprint 1, or the same team has sprint n-1 with its retrospective done.

    The qualifying (team, next number) pairs are made distinct before the join, so
    repeated rows never multiply the output.
    """
    numbered = sprints.withColumn("_n", sprint_number(F.col("sprint_id")))
    done = (
        numbered.where((F.col("estado") == F.lit(RETRO_DONE)) & F.col("_n").isNotNull())
        .select(F.col("team").alias("_team"), (F.col("_n") + 1).alias("_next"))
        .distinct()
        .withColumn("_ok", F.lit(True))
    )
    joined = numbered.join(done, (F.col("team") == F.col("_team")) & (F.col("_n") == F.col("_next")), "left")
    allowed = (F.col("_n") == 1) | F.col("_ok").isNotNull()
    return joined.select("sprint_key", "team", "sprint_id", F.coalesce(allowed, F.lit(False)).alias("allowed"))


def secret_paths(staged: DataFrame) -> DataFrame:
    """Staged rows blocked by a secret-path rule, with the first rule that matches."""
    return staged.select("commit_id", "path", secret_rule(F.col("path")).alias("rule")).where(F.col("rule").isNotNull())


def placeholder_warnings(staged: DataFrame) -> DataFrame:
    return staged.where(placeholder_warning(F.col("path"), F.col("body"))).select("commit_id", "path")


def commit_gate(staged: DataFrame) -> DataFrame:
    """Per commit: staged files, blocked files, warned files, and whether the commit is blocked.

    One pass: the rules are evaluated per row and summed in one grouped aggregate.
    """
    blocked = secret_rule(F.col("path")).isNotNull()
    warned = placeholder_warning(F.col("path"), F.col("body"))
    return (
        staged.groupBy("commit_id")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(blocked).alias("n_blocked"),
            F.count_if(warned).alias("n_warned"),
        )
        .withColumn("blocked", F.col("n_blocked") > 0)
    )
