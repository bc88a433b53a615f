"""Every stage of the pipeline on documents with nulls, repeated rows and columns named like those the operators add."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["kept", "keep_id", "class_id", "loser", "spans", "anchor", "words", "n_words", "text_sha256", "node", "component", "piece", "start", "length", "sequence_id", "offset"]


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_ignores_other_columns_and_returns_them(spark, odd, name, stage):
    wide = odd.withColumns({c: F.lit("extra") for c in CLASHING})
    plain, result = stage(spark, odd, ""), stage(spark, wide, "")
    assert plain.columns == odd.columns and result.columns == wide.columns
    assert result.where(" AND ".join(f"{c} = 'extra'" for c in CLASHING)).count() == result.count()
    rows = [Counter((r.doc_id, r.text) for r in df.select("doc_id", "text").collect()) for df in (plain, result)]
    assert rows[0] == rows[1]


def test_packing_places_every_row(spark, odd):
    wide = odd.withColumns({c: F.lit("extra") for c in CLASHING})
    packed = corpus_pipeline.packing(spark, wide, "")
    assert packed.where("piece = 0").count() == odd.count()
    assert packed.select("sequence_id", "offset").distinct().count() == packed.count()
