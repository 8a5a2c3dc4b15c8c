from pyspark.sql import functions as F

from fieldspark.operators.repeats import split_repeated


def test_rows_of_a_repeated_key_stay_together_and_the_others_are_not_shuffled(spark):
    rows = spark.createDataFrame(
        [("a", 1), ("b", 1), ("a", 2), (None, 1), ("c", 1), (None, 2)], "key string, nth int")
    alone, repeated = split_repeated(rows, [F.col("key")])
    assert sorted(r["key"] for r in alone.collect()) == ["b", "c"]
    assert sorted((r["key"] or "", r["nth"]) for r in repeated.collect()) == [("", 1), ("", 2), ("a", 1), ("a", 2)]
    assert "hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()
