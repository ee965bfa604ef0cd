"""Half-up rounding of exact quotients."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillcast.functions.numeric import exact_mean, exact_ratio
from tillcast.models.isolation_forest import exact_quantile, tree_samples


def test_quotients_are_rounded_once(spark):
    rows = [(Decimal("100.00"), 20001, "0.00"), (Decimal("1.00"), 8, "0.13"), (Decimal("-1.00"), 8, "-0.13"),
            (Decimal("1.00"), -8, "-0.13"), (Decimal("10.00"), 3, "3.33"), (Decimal("5.00"), 0, None), (None, 2, None)]
    table = spark.createDataFrame(rows, "a decimal(18,2), b long, want string")
    got = table.select("want", exact_ratio(F.col("a"), F.col("b"), 2).alias("got")).collect()
    assert all((r.got is None) if r.want is None else r.got == Decimal(r.want) for r in got)
    assert spark.range(1).select(exact_mean(F.lit(100), F.lit(2001), 1)).first()[0] == Decimal("0.0")


def test_quantile_is_exact(spark):
    import numpy as np
    values = np.random.default_rng(1).normal(size=5000).round(2)
    for part in (values, values[:7], values[:1]):
        table = spark.createDataFrame([(float(v),) for v in part], "v double")
        assert np.isclose(exact_quantile(table, "v", 0.95), np.quantile(part, 0.95))
    assert exact_quantile(table.limit(0), "v", 0.95) is None


def test_quantile_of_many_ties_needs_few_values(spark):
    import numpy as np
    values = np.concatenate([np.full(3000, 0.5), np.random.default_rng(8).normal(size=3000)])
    table = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.0, 0.3, 0.5, 0.95, 1.0):
        assert np.isclose(exact_quantile(table, "v", q, most=20), np.quantile(values, q))


def test_every_row_can_enter_a_tree(spark):
    rows = spark.range(3000)
    drawn = tree_samples(rows, 3000, 100, 256, 42)
    sizes = [r["count"] for r in drawn.groupBy("tree").count().collect()]
    assert sizes == [256] * 100
    assert drawn.select("id").distinct().count() > 2990
