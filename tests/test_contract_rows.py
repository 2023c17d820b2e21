"""Small tables whose whole result was worked out by hand."""

from prepkit.operators import impute, profile
from prepkit.plans import survey as sv


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_keys_and_their_total(spark):
    schema = "k long, day string"
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "c"), (3, None)], schema)
    assert rows_of(profile.duplicate_counts(df, "k", "day")) == [(1, 3, 2, 2), (3, 2, 1, 1), (None, 6, 3, 3)]
    assert rows_of(profile.duplicate_counts(df.limit(0), "k", "day")) == [(None, 0, 0, 0)]


def test_sampled_answers_are_whole_rows(spark, sf001):
    answers = spark.read.parquet(f"{sf001}/dev_survey.parquet")
    sample = sv.sample_rows(spark, sf001)
    assert sample.columns == answers.columns
    assert sample.count() == 15 and sample.exceptAll(answers).count() == 0


def test_group_means_of_sold_homes(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, None), (None, 3.0)], "fips long, tax double")
    assert rows_of(profile.group_mean(df, "fips", ["tax"])) == [(1, 3, 3.0), (None, 1, 3.0)]


def test_imputed_values_come_from_the_nearest_donor(spark):
    rows = [(1, 0.0, 10.0, "train"), (2, 2.0, 20.0, "train"), (3, 1e12, 30.0, "train"), (4, 1.0, None, "test"),
            (5, 1.9, None, "test"), (6, 9e11, None, "train"), (7, None, None, "test"), (8, 1.0, 99.0, "test")]
    df = spark.createDataFrame(rows, "id long, x double, age double, split string")
    found = {r.id: (r.age, r.imputed) for r in impute.knn_impute(df, "age", ["x"], "id").collect()}
    assert found == {1: (10.0, False), 2: (20.0, False), 3: (30.0, False), 4: (10.0, True), 5: (20.0, True),
                     6: (30.0, True), 7: (None, False), 8: (99.0, False)}
