"""Table writers: compaction, deduplication and the latest-state merge."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from skymetrics.operators import compact, upsert
from skymetrics.plans import history


def test_compaction_keeps_rows_and_is_idempotent(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    first = history.compact_observation_history(spark, base, out=str(tmp_path / "a"))
    src = spark.read.parquet(f"{base}/observation_history.parquet")
    cols = src.columns
    assert first.select(cols).exceptAll(src).count() == 0
    assert src.exceptAll(first.select(cols)).count() == 0
    again = compact.compact(first, str(tmp_path / "b")).select(*cols, "day")
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    nulls = first.where(F.col("timestamp").isNull())
    assert nulls.where(F.col("day").isNotNull()).count() == 0


def test_a_table_is_never_written_over(spark, data_root, tmp_path):
    base, out = f"{data_root}/odd", str(tmp_path / "c")
    rows = history.compact_observation_history(spark, base, out=out).count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        history.compact_observation_history(spark, base, out=out)
    assert spark.read.parquet(f"{out}/observations").count() == rows


def test_merge_is_order_and_split_invariant(spark, data_root, tmp_path):
    obs = spark.read.parquet(f"{data_root}/odd/observation_history.parquet") \
               .where(F.col("city").isNotNull())
    whole = upsert.newest_per_city(obs)
    parts = obs.randomSplit([0.3, 0.3, 0.4], seed=7)
    path = str(tmp_path / "state")
    for i in (2, 1, 0, 2):
        upsert.merge_into_table(parts[i], path, i)
    state = upsert.read_state(spark, path)
    assert state.exceptAll(whole).count() == 0 and whole.exceptAll(state).count() == 0
    assert spark.read.parquet(path).count() <= 3 * whole.count()


def test_dedupe_history_keeps_all_columns(spark, data_root, tmp_path):
    root = str(tmp_path / "d")
    out = history.dedupe_observation_history(spark, f"{data_root}/odd", out=root)
    full = spark.read.parquet(f"{root}/observations")
    src = spark.read.parquet(f"{data_root}/odd/observation_history.parquet")
    assert full.agg(F.sum("copies")).first()[0] == src.count()
    assert set(src.columns) <= set(full.columns)
    assert out.count() == full.count()
