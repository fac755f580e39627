"""Forests fitted by many tasks. The rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import forest


def table(spark, parts=5):
    """The label is 10 where a is over 30 and b is 2, else 1; c tells nothing."""
    a, b = F.col("id") % 61, (F.col("id") % 7 % 3).cast("int")
    label = F.when((a > 30) & (b == 2), 10.0).otherwise(1.0)
    return spark.range(0, 6000, 1, parts).select(a.alias("a"), b.alias("b"), (F.col("id") * 37 % 1000 / 7).alias("c"), label.alias("label"))


def test_a_forest_learns_from_the_rows_of_all_tasks_and_can_be_kept(spark, tmp_path):
    rows = table(spark)
    fitted = forest.fit_forest(rows, ["a", "b", "c"], "label", trees=12, depth=6, seed=3)
    error = F.avg(F.abs(F.col("prediction") - F.col("label")))
    assert fitted.predict(rows).agg(error).first()[0] < 0.2
    fitted.save(spark, str(tmp_path / "m"))
    again = forest.load_forest(spark, str(tmp_path / "m"))
    told = [[r["prediction"] for r in f.predict(rows).collect()] for f in (fitted, again)]
    assert told[0] == told[1]
    same = forest.fit_forest(rows, ["a", "b", "c"], "label", trees=12, depth=6, seed=3)
    assert (same.limit == fitted.limit).all() and (same.mean == fitted.mean).all()


def test_all_rows_are_kept_and_take_few_bytes(spark):
    limits = [forest._limits(x) for x in table(spark).select("a", "b", "c").toPandas().to_numpy(float).T]
    assert [len(x) for x in limits[:2]] == [60, 2] and 50 <= len(limits[2]) < forest.BINS
    doubles = table(spark).select(*[F.col(c).cast("double") for c in ("a", "b", "c", "label")])
    packed = doubles.mapInArrow(forest._binned(limits), "part bigint, chunk bigint, bins binary, labels binary")
    assert packed.agg(F.sum(F.length("bins")), F.sum(F.length("labels"))).first() == (6000 * 3, 6000 * 8)


def test_one_label_gives_one_answer_and_no_rows_give_an_error(spark):
    rows = table(spark, 2).where("label = 1")
    fitted = forest.fit_forest(rows, ["a", "b"], "label", trees=2, depth=3, seed=1)
    assert {r["prediction"] for r in fitted.predict(rows).collect()} == {1.0}
    with pytest.raises(ValueError, match="no rows"):
        forest.fit_forest(rows.limit(0), ["a", "b"], "label", trees=2, depth=3, seed=1)


def test_a_common_value_has_its_own_bin():
    limits = forest._limits(np.concatenate([np.arange(200.0), np.full(100, 131.0)]))
    assert {130.5, 131.5} <= set(limits) and len(limits) < forest.BINS
