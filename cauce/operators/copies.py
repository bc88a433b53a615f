"""Compare a table with a copy of it elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_differences(table: DataFrame, copy: DataFrame, key: str = "id") -> DataFrame:
    """``(key, problem, differs)`` for every key on which ``copy`` does not agree with ``table``.

    * ``missing``: in the table, not in the copy; ``extra``: the other way round;
    * ``repeated``: more than once in the copy;
    * ``changed``: in both, but some column has more than one value; ``differs`` names these
      columns in the table's order.

    Null equals null. Columns that only the copy has are ignored; one that it lacks is an
    error. Both sides go through one aggregate that combines before the shuffle, so even a
    row that was copied very often stays cheap.
    """
    columns = [c for c in table.columns if c != key]
    sides = [side.select(key, *columns, F.lit(copied).alias("_copied")) for side, copied in ((table, 0), (copy, 1))]
    rows = F.count("*")

    def name_if_different(column: str):
        filled = F.count(column)
        return F.when((F.min(column) != F.max(column)) | ((filled > 0) & (filled < rows)), F.lit(column))

    copies = F.sum("_copied")
    per_key = sides[0].unionByName(sides[1]).groupBy(key).agg(
        copies.alias("_copies"), (rows - copies).alias("_rows"), F.concat_ws(",", *[name_if_different(c) for c in columns]).alias("_differs")
    )
    problems = {
        "missing": "_copies = 0",
        "extra": "_rows = 0",
        "repeated": "_copies > 1",
        "changed": "_copies > 0 AND _rows > 0 AND _differs <> ''",
    }
    found = F.array_compact(F.array(*[F.when(F.expr(condition), F.lit(name)) for name, condition in problems.items()]))
    return per_key.select(key, F.explode(found).alias("problem"), "_differs").select(
        key, "problem", F.when(F.col("problem") == "changed", F.col("_differs")).alias("differs")
    )
