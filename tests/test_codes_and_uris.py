from pyspark.sql import functions as F

from nestflow.functions.codes import ALPHABET, base62_code


def reference_code(n: int) -> str:
    """Plain base-62 conversion used as the expected value."""
    if n <= 0:
        return ""
    digits = []
    while n:
        n, r = divmod(n, 62)
        digits.append(ALPHABET[r])
    return "".join(reversed(digits))


def test_base62_known_values(spark):
    ids = [1, 26, 27, 61, 62, 1000000, 0, -5, 9223372036854775807, 62**10, 62**10 - 1, None]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = dict(df.select("id", base62_code("id").alias("c")).collect())
    assert got[1] == "b" and got[27] == "B" and got[61] == "9" and got[62] == "ba"
    assert got[1000000] == "emjc"
    assert got[9223372036854775807] == "k9viXaIfiWh"
    assert got[0] == "" and got[-5] == ""
    assert got[None] is None
    for i in ids:
        if i is not None:
            assert got[i] == reference_code(i)


def test_base62_matches_plain_conversion_on_a_range(spark):
    df = spark.range(0, 5000).select(F.col("id"), base62_code("id").alias("c"))
    for row in df.collect():
        assert row.c == reference_code(row.id)
