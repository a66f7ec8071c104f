from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadline.functions.numeric import div_round_half_even

PAIRS = st.lists(
    st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**6)), min_size=1, max_size=40
)


@settings(max_examples=10, deadline=None)
@given(pairs=PAIRS)
def test_half_even_division_matches_exact_fractions(spark, pairs):
    # Add exact ties so every run covers the .5 case.
    pairs = pairs + [(2 * d * q + d, 2 * d) for q, d in [(3, 1), (-4, 3), (0, 7)]]
    df = spark.createDataFrame(pairs, "num BIGINT, den BIGINT")
    got = [r[0] for r in df.select(div_round_half_even(F.col("num"), F.col("den"))).collect()]
    assert got == [round(Fraction(n, d)) for n, d in pairs]
