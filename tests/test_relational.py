"""Hot-key split join equals a plain join; hot keys are bounded by their share."""

from stationmaster.operators.relational import hot_keys, split_join


def test_split_join_equals_plain_join(spark):
    # Made-up rows for the test: key 'HOT' holds half of the big side, one key is NULL, one unmatched.
    big_rows = [(i, "HOT") for i in range(50)] + [(100 + i, f"K{i % 7}") for i in range(45)]
    big_rows += [(200, None), (201, "NOPE")]
    big = spark.createDataFrame(big_rows, "n long, k string")
    small = spark.createDataFrame([("HOT", "h")] + [(f"K{i}", f"v{i}") for i in range(7)], "k string, v string")
    assert {r.k for r in hot_keys(big, "k", share=0.2).collect()} == {"HOT"}
    got = sorted(tuple(r) for r in split_join(big, small, "k", share=0.2).select("n", "k", "v").collect())
    want = sorted(tuple(r) for r in big.join(small, "k").select("n", "k", "v").collect())
    assert got == want and len(got) == 95
