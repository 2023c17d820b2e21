"""Developer-survey jobs: null reports, recoding of year phrases, fills, outlier rules,
distribution summaries and the full cleaning pipeline with nearest-neighbour imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.operators import distributions, features, impute, missing, outliers, profile, relational
from prepkit.operators.quantiles import exact_quantiles_long
from prepkit.session import save_table
from prepkit.sources.tables import read_table

NUMERIC = ["Age", "Comp", "WorkWeekHrs"]
YEAR_COLS = ["Age1stCode", "YearsCode", "YearsCodePro"]
FILL_COLS = ["Gender", "Country", "EdLevel"]
# Whole-cell answers that stand for a number of years.
YEAR_PHRASES = {"Younger than 5 years": 4, "Older than 85": 85, "More than 50 years": 50, "Less than 1 year": 0}
PAY_CAP = 1_000_000.0
SPLIT_SEED = 123
SAMPLE_SEED = 7


def _survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dev_survey")


def recode_year(col: Column) -> Column:
    """Phrase -> its number, digits -> that integer, NULL -> NULL, other text -> NULL."""
    expr = None
    for phrase, value in YEAR_PHRASES.items():
        expr = F.when(col == phrase, F.lit(value)) if expr is None else expr.when(col == phrase, F.lit(value))
    digits = col.rlike(r"\A[0-9]+\z")
    return expr.when(digits, col.try_cast("long")).otherwise(F.lit(None)).cast("long")


def is_bad_year(col: Column) -> Column:
    """True for text that is neither digits nor a known phrase."""
    return col.isNotNull() & ~col.rlike(r"\A[0-9]+\z") & ~col.isin(list(YEAR_PHRASES))


def recode_years_frame(survey: DataFrame) -> DataFrame:
    bad = F.lit(False)
    for c in YEAR_COLS:
        bad = bad | is_bad_year(F.col(c))
    return survey.select("Respondent", *[recode_year(F.col(c)).alias(c) for c in YEAR_COLS], bad.alias("bad"))


def recode_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year answers as integers with a flag for unreadable text."""
    return recode_years_frame(_survey(spark, base_dir))


def year_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers of both surveys with unreadable year text, with their original values, for
    correction by hand."""
    online, paper = (read_table(spark, base_dir, t).select(F.lit(t).alias("source"), "Respondent", *YEAR_COLS)
                     for t in ("dev_survey", "paper_survey"))
    bad = F.lit(False)
    for c in YEAR_COLS:
        bad = bad | is_bad_year(F.col(c))
    return online.unionByName(paper).filter(bad)


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The survey with uniform column names."""
    return relational.normalize_names(_survey(spark, base_dir))


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.histogram(_survey(spark, base_dir), NUMERIC, bins=20)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.box_stats(_survey(spark, base_dir), NUMERIC, whis=3.0)


def columns_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.columns_with_nulls(_survey(spark, base_dir))


def drop_sparse_rows(spark: SparkSession, base_dir: str, thresh: int = 10) -> DataFrame:
    return missing.drop_sparse_rows(_survey(spark, base_dir), thresh)


def missing_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    out = missing.missing_indicators(_survey(spark, base_dir), ["Comp", "Age", "WorkWeekHrs"])
    return out.select("Respondent", "Comp_missing", "Age_missing", "WorkWeekHrs_missing")


def fill_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.fill_mode(_survey(spark, base_dir), FILL_COLS).select("Respondent", *FILL_COLS)


def mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.modes(_survey(spark, base_dir), FILL_COLS)


def iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.iqr_fences(_survey(spark, base_dir), ["Comp", "Age"], [1.5, 3.0])


def remove_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.remove_outliers(_survey(spark, base_dir), ["Comp", "Age", "WorkWeekHrs"], 1.5)


def remove_upper_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.remove_upper_outliers(_survey(spark, base_dir), ["Age", "Comp"], 3.0)


def cap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.cap_values(_survey(spark, base_dir), "Comp", PAY_CAP, "Comp_capped") \
        .select("Respondent", "Comp", "Comp_capped")


def value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_shares(_survey(spark, base_dir), "Gender")


def sample_rows(spark: SparkSession, base_dir: str, n: int = 15, seed: int = SAMPLE_SEED) -> DataFrame:
    return features.sample_rows(_survey(spark, base_dir), n, seed, "Respondent")


def prepare_survey(survey: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaning before imputation: sparse columns then rows (both at 0.5), required year
    answers, gender filled by its mode, phrases recoded, then the exact 60/20/20 split."""
    cols_kept = missing.drop_sparse_columns(survey, 0.5)
    rows_kept = missing.drop_sparse_rows(cols_kept, missing.round_half_even(0.5 * len(cols_kept.columns)))
    present = [c for c in YEAR_COLS if c in rows_kept.columns]
    answered = rows_kept.dropna(subset=present) if present else rows_kept
    filled = missing.fill_mode(answered, ["Gender"]) if "Gender" in answered.columns else answered
    recoded = filled.withColumns({c: recode_year(F.col(c)) for c in present})
    return features.split_three_way(recoded, seed=seed, cols=["Respondent"])


def clean_survey(survey: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    prepared = prepare_survey(survey, seed)
    return impute.knn_impute(prepared, "Age", YEAR_COLS, "Respondent").drop("imputed")


def survey_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_survey(_survey(spark, base_dir))


def survey_parts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned train, validate and test answers as three DataFrames."""
    return features.split_parts(survey_clean(spark, base_dir))


def knn_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ages filled from the nearest training answer on the three year features."""
    prepared = prepare_survey(_survey(spark, base_dir))
    out = impute.knn_impute(prepared, "Age", YEAR_COLS, "Respondent")
    return out.select("Respondent", "Age", "imputed", "split")


def choice_profile(answers: DataFrame, choices: str, value: str) -> DataFrame:
    """How often each choice of a multi-choice answer occurs, the median ``value`` of the rows that name it,
    and the other choice most often named with it."""
    pieces = F.transform(F.split(F.col(choices), ";"), F.trim)
    rows = save_table(answers.select(F.array_distinct(F.filter(pieces, lambda c: c != "")).alias("all"), F.col(value).alias("value"))
                      .filter(F.size("all") > 0), "choices")
    named = rows.select(F.explode("all").alias("language"), "all", "value")
    total = rows.agg(F.count(F.lit(1)).alias("_rows"))
    counts = named.groupBy("language").agg(F.count(F.lit(1)).alias("answers"))
    medians = exact_quantiles_long(named, ["language"], "value", [0.5]).select("language", F.col("value").alias("median"))
    pairs = named.select("language", F.explode("all").alias("often_with")).filter("language <> often_with") \
        .groupBy("language", "often_with").agg(F.count(F.lit(1)).alias("both_answers"))
    most = Window.partitionBy("language").orderBy(F.col("both_answers").desc(), "often_with")
    partner = pairs.withColumn("_at", F.row_number().over(most)).filter("_at = 1").drop("_at")
    return counts.join(medians, "language", "left").join(partner, "language", "left").join(total, how="cross").select(
        "language", "answers", (F.col("answers") * 100.0 / F.col("_rows")).alias("share_pct"), "median", "often_with",
        F.coalesce("both_answers", F.lit(0)).alias("both_answers"))


def survey_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, median pay and most frequent companion of each programming language."""
    return choice_profile(_survey(spark, base_dir), "LanguageWorkedWith", "Comp").withColumnRenamed("median", "median_comp")


# --- reference SQL (DuckDB) for the tests ------------------------------------------------

PAY_CAPPED_SQL = """
SELECT Respondent, Comp, CASE WHEN Comp > 1000000 THEN CAST(1000000 AS DOUBLE) ELSE Comp END AS Comp_capped
FROM dev_survey
"""

MISSING_FLAGS_SQL = """
SELECT Respondent, CAST(Comp IS NULL AS INTEGER) AS Comp_missing, CAST(Age IS NULL AS INTEGER) AS Age_missing,
       CAST(WorkWeekHrs IS NULL AS INTEGER) AS WorkWeekHrs_missing
FROM dev_survey
"""

_SURVEY_COLS = ["Respondent", "MainBranch", "Hobbyist", "Age", "Age1stCode", "YearsCode", "YearsCodePro", "Gender",
                "Country", "EdLevel", "Comp", "WorkWeekHrs", "DevType", "LanguageWorkedWith"]

SURVEY_NULL_COLUMNS_SQL = "WITH c AS (SELECT count(*) AS n, " + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in _SURVEY_COLS) + " FROM dev_survey) " + " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, {c} AS null_count, CAST({c} AS DOUBLE) * 100 / n AS pct_null FROM c WHERE {c} > 0"
    for c in _SURVEY_COLS)

DENSE_ANSWERS_SQL = "SELECT * FROM dev_survey WHERE (" + " + ".join(
    f"CAST({c} IS NOT NULL AS INTEGER)" for c in _SURVEY_COLS) + ") >= 10"

_YEAR_CASE = """CAST(CASE WHEN {c} = 'Younger than 5 years' THEN 4 WHEN {c} = 'Older than 85' THEN 85
  WHEN {c} = 'More than 50 years' THEN 50 WHEN {c} = 'Less than 1 year' THEN 0
  WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END AS BIGINT)"""
_YEAR_BAD = """({c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]+')
  AND {c} NOT IN ('Younger than 5 years', 'Older than 85', 'More than 50 years', 'Less than 1 year'))"""

RECODED_YEARS_SQL = "SELECT Respondent, " + ", ".join(
    _YEAR_CASE.format(c=c) + f" AS {c}" for c in YEAR_COLS) + ", coalesce(" + " OR ".join(
    _YEAR_BAD.format(c=c) for c in YEAR_COLS) + ", false) AS bad FROM dev_survey"

_LONG_ANSWERS = ("SELECT 'Gender' AS attribute, Gender AS value FROM dev_survey UNION ALL "
                 "SELECT 'Country', Country FROM dev_survey UNION ALL SELECT 'EdLevel', EdLevel FROM dev_survey")

ANSWER_MODES_SQL = f"""
WITH c AS (SELECT attribute, value, count(*) AS cnt FROM ({_LONG_ANSWERS}) WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT attribute, value, cnt AS count FROM c
QUALIFY row_number() OVER (PARTITION BY attribute ORDER BY cnt DESC, value) = 1
"""

MODE_FILLED_SQL = f"""
WITH m AS ({ANSWER_MODES_SQL})
SELECT Respondent, coalesce(Gender, (SELECT value FROM m WHERE attribute = 'Gender')) AS Gender,
       coalesce(Country, (SELECT value FROM m WHERE attribute = 'Country')) AS Country,
       coalesce(EdLevel, (SELECT value FROM m WHERE attribute = 'EdLevel')) AS EdLevel
FROM dev_survey
"""

GENDER_SHARES_SQL = """
WITH c AS (SELECT Gender, count(*) AS count FROM dev_survey WHERE Gender IS NOT NULL GROUP BY Gender),
     t AS (SELECT count(*) AS n FROM dev_survey),
     mm AS (SELECT min(count) AS lo, max(count) AS hi FROM c)
SELECT Gender, count, CAST(count AS DOUBLE) * 100 / n AS pct,
       CASE WHEN hi > lo THEN CAST(count - lo AS DOUBLE) / (hi - lo) ELSE 0.0 END AS scaled
FROM c, t, mm
"""

PAY_AGE_FENCES_SQL = """
WITH v AS (SELECT 'Comp' AS attribute, Comp AS value FROM dev_survey UNION ALL SELECT 'Age', Age FROM dev_survey),
     q AS (SELECT attribute, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
           FROM v WHERE value IS NOT NULL GROUP BY attribute),
     k AS (SELECT unnest([1.5, 3.0]::DOUBLE[]) AS k)
SELECT attribute, k, n, q1, q3, q3 - q1 AS iqr, q1 - k * (q3 - q1) AS lower, q3 + k * (q3 - q1) AS upper FROM q, k
"""

BELOW_UPPER_FENCES_SQL = """
WITH f AS (SELECT quantile_cont(Age, 0.75) + 3 * (quantile_cont(Age, 0.75) - quantile_cont(Age, 0.25)) AS ua,
                  quantile_cont(Comp, 0.75) + 3 * (quantile_cont(Comp, 0.75) - quantile_cont(Comp, 0.25)) AS uc
           FROM dev_survey)
SELECT d.* FROM dev_survey d, f WHERE d.Age < f.ua AND d.Comp < f.uc
"""

_NUMERIC_LONG = ("SELECT 'Age' AS attribute, Age AS value FROM dev_survey UNION ALL SELECT 'Comp', Comp FROM dev_survey "
                 "UNION ALL SELECT 'WorkWeekHrs', WorkWeekHrs FROM dev_survey")

SURVEY_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT * FROM ({_NUMERIC_LONG}) WHERE value IS NOT NULL),
lim AS (SELECT attribute, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
               CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
        FROM v GROUP BY attribute),
w AS (SELECT attribute, lo, hi, (hi - lo) / 20 AS width FROM lim),
g AS (SELECT v.attribute, v.value, w.lo, w.width,
             least(greatest(CAST(floor((v.value - w.lo) / w.width) AS INTEGER), 0), 19) AS guess
      FROM v JOIN w USING (attribute)),
b AS (SELECT attribute, least(greatest(CASE WHEN value < lo + guess * width THEN guess - 1
                                            WHEN value >= lo + (guess + 1) * width AND guess < 19 THEN guess + 1
                                            ELSE guess END, 0), 19) AS bin FROM g),
c AS (SELECT attribute, bin, count(*) AS count FROM b GROUP BY 1, 2),
grid AS (SELECT attribute, CAST(unnest(range(0, 20)) AS INTEGER) AS bin, lo, hi, width FROM w)
SELECT grid.attribute, grid.bin, grid.lo + grid.bin * grid.width AS lower,
       CASE WHEN grid.bin = 19 THEN grid.hi ELSE grid.lo + (grid.bin + 1) * grid.width END AS upper,
       coalesce(c.count, 0) AS count
FROM grid LEFT JOIN c ON grid.attribute = c.attribute AND grid.bin = c.bin
"""

SURVEY_BOXES_SQL = f"""
WITH v AS (SELECT * FROM ({_NUMERIC_LONG}) WHERE value IS NOT NULL),
q AS (SELECT attribute, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY attribute),
j AS (SELECT v.attribute, v.value, q.q1 - 3 * (q.q3 - q.q1) AS lf, q.q3 + 3 * (q.q3 - q.q1) AS uf
      FROM v JOIN q USING (attribute))
SELECT q.attribute, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN value >= lf AND value <= uf THEN value END) AS lower_whisker,
       max(CASE WHEN value >= lf AND value <= uf THEN value END) AS upper_whisker,
       count(*) FILTER (WHERE NOT (value >= lf AND value <= uf)) AS outliers
FROM q JOIN j USING (attribute) GROUP BY q.attribute, q.n, q.q1, q.median, q.q3
"""

LANGUAGE_PROFILE_SQL = """
WITH c AS (SELECT Respondent, Comp, list_distinct(list_filter(list_transform(string_split(LanguageWorkedWith, ';'),
                  lambda x: trim(x)), lambda x: x <> '')) AS chosen FROM dev_survey),
n AS (SELECT *, unnest(chosen) AS language FROM c),
p AS (SELECT n.language, m.language AS often_with, count(*) AS both_answers FROM n JOIN n m USING (Respondent)
      WHERE n.language <> m.language GROUP BY n.language, m.language
      QUALIFY row_number() OVER (PARTITION BY n.language ORDER BY count(*) DESC, m.language) = 1)
SELECT language, count(*) AS answers, count(*) * 100.0::DOUBLE / (SELECT count(*) FROM c WHERE len(chosen) > 0) AS share_pct,
       quantile_cont(Comp, 0.5) AS median_comp, any_value(often_with) AS often_with,
       coalesce(any_value(both_answers), 0) AS both_answers
FROM n LEFT JOIN p USING (language) GROUP BY language
"""
