from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stationmaster.functions.expressions import exact_mean, pct_change, share_pct


@pytest.mark.parametrize("part,whole", [("49.99", "1000000"), ("4949.99", "1000000"), ("-12.35", "1000"), ("1", "3"), ("125", "100000")])
def test_percentages_are_rounded_once(spark, part, whole):
    row = spark.createDataFrame([(Decimal(part), Decimal(whole))], "p decimal(12,2), w decimal(12,2)")
    got = row.select(share_pct(F.col("p"), F.col("w")), pct_change(F.col("w") + F.col("p"), F.col("w")), share_pct(F.col("p"), F.lit(0))).first()
    exact = (Decimal(part) * 100 / Decimal(whole)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert got[0] == exact and got[1] == exact and got[2] is None


def test_means_are_rounded_once(spark):
    # 150.02 / 30001 = 0.00500049998...: rounding to ten places first would give 0.005001.
    rows = spark.range(30_001).select(F.when(F.col("id") == 7, F.lit(Decimal("150.02"))).otherwise(F.lit(Decimal(0))).cast("decimal(30,2)").alias("x"))
    assert rows.select(exact_mean("x")).first()[0] == Decimal("0.005000")
    assert rows.where("id < 0").select(exact_mean("x")).first()[0] is None
