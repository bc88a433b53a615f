"""Rules that mark staged files as secrets or as carrying unfilled placeholders.

Each pattern must match the whole path, case-sensitively; '*' matches any run of
characters, '/' included. The first rule that matches names the block.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocked path patterns, in rule order (rule name, glob patterns).
SECRET_PATH_RULES = (
    ("env_file", (".env", ".env.local", ".env.production", ".env.development")),
    ("oauth_credential", ("client_secret*.json", "*client_secret*.json", "*credentials*.json")),
    ("crypto_key", ("*.pem", "*.key", "*.p12")),
)

# Placeholder marker that must not reach a commit, and the template path exempt from it
# (the dots of the template pattern match any single character).
PLACEHOLDER_MARK = "CHANGEME_"
PLACEHOLDER_EXEMPT_PATH = ".env.template"


def glob_to_regex(pattern: str) -> str:
    """Whole-string regex for a glob whose only wildcard is '*'."""
    return "(?s)^" + ".*".join(re.escape(part) for part in pattern.split("*")) + r"\z"


def rule_regex(patterns: tuple[str, ...]) -> str:
    return "|".join(f"(?:{glob_to_regex(p)})" for p in patterns)


def secret_rule(path: Column) -> Column:
    """Name of the first rule whose pattern matches the whole path, else null."""
    expr = None
    for name, patterns in SECRET_PATH_RULES:
        cond = path.rlike(rule_regex(patterns))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def placeholder_warning(path: Column, body: Column) -> Column:
    """True when the body holds the placeholder mark and the path is not the template."""
    return F.coalesce(body.contains(PLACEHOLDER_MARK) & ~path.rlike("(?s)" + PLACEHOLDER_EXEMPT_PATH), F.lit(False))
