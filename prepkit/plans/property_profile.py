"""Profiling and cleaning jobs over the property tables.

Each function takes (spark, base_dir) and returns a lazy DataFrame over the Parquet tables
in ``base_dir``; actions happen only where an output schema depends on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import null_safe_equal_flag, safe_ratio, years_since
from prepkit.operators import missing, outliers, profile, relational
from prepkit.operators.quantiles import exact_quantiles_long, unpivot_values
from prepkit.operators.ranking import global_positions
from prepkit.plans.property import property_acquire
from prepkit.session import save_table
from prepkit.sources.tables import read_table

PROPS = "properties_2017"
SALES = "predictions_2017"

# Probabilities reported by the quantile jobs.
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _props(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROPS)


def nulls_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and 0-1 share of every column of the acquired properties."""
    return missing.nulls_by_column(property_acquire(spark, base_dir))


def row_null_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per property record."""
    return missing.row_null_count(_props(spark, base_dir), key="id")


def nulls_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many acquired rows miss each number of columns."""
    return missing.nulls_by_row(property_acquire(spark, base_dir))


def null_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property records counted by their set of missing columns."""
    return missing.null_patterns(_props(spark, base_dir))


def drop_sparse_columns(spark: SparkSession, base_dir: str, p: float = 0.5) -> DataFrame:
    """Report of the property columns kept at a non-null share of ``p``."""
    report, _ = missing.sparse_column_report(_props(spark, base_dir), p)
    return report


def sparse_columns_kept(spark: SparkSession, base_dir: str, p: float = 0.5) -> DataFrame:
    """The property table restricted to the columns kept at a non-null share of ``p``."""
    return missing.drop_sparse_columns(_props(spark, base_dir), p)


def handle_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The property table pruned by null share: columns at 0.5, then rows at 0.7."""
    return missing.handle_missing(_props(spark, base_dir), 0.5, 0.7)


def fill_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-filled lot size and year built, mean-filled finished area."""
    props = _props(spark, base_dir).select("id", "lotsizesquarefeet", "yearbuilt", "calculatedfinishedsquarefeet")
    return missing.fill_statistic(props, medians=["lotsizesquarefeet", "yearbuilt"],
                                  means=["calculatedfinishedsquarefeet"])


def single_unit_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-unit homes picked from the raw parcel table."""
    return relational.single_unit_lenient(_props(spark, base_dir))


def iqr_outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels whose tax value is strictly above the upper 1.5 IQR fence."""
    props = _props(spark, base_dir)
    return outliers.upper_outlier_rows(props, "taxvaluedollarcnt", 1.5, ["id", "parcelid"])


def treat_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """log1p of tax value; finished-area outliers replaced by the median."""
    props = _props(spark, base_dir)
    treated = outliers.replace_outliers_with_median(props, "calculatedfinishedsquarefeet", 1.5, "area_treated")
    return treated.select("id", F.log1p("taxvaluedollarcnt").alias("log_taxvalue"), "area_treated")


def age_from_year(spark: SparkSession, base_dir: str, as_of_year: int = 2017) -> DataFrame:
    """Age of each property at a pinned year."""
    return _props(spark, base_dir).select("id", "yearbuilt", years_since(F.col("yearbuilt"), as_of_year).alias("age"))


def equality_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the bathroom count equals the calculated bathroom number."""
    return _props(spark, base_dir).select(
        "id", null_safe_equal_flag(F.col("bathroomcnt"), F.col("calculatedbathnbr")).alias("same_baths"))


def tax_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax as a percentage of assessed value, and the land share of the value."""
    return _props(spark, base_dir).select(
        "id", safe_ratio(F.col("taxamount") * 100.0, F.col("taxvaluedollarcnt")).alias("tax_rate_pct"),
        safe_ratio(F.col("landtaxvaluedollarcnt"), F.col("taxvaluedollarcnt")).alias("land_share"))


def column_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_info(_props(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.distinct_counts(_props(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(_props(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of land use, zoning and county codes, NULL as a group."""
    return profile.value_counts(_props(spark, base_dir), ["propertylandusetypeid", "propertyzoningdesc", "fips"])


def grouped_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bedroom counts within each land use."""
    return profile.grouped_value_counts(_props(spark, base_dir), "propertylandusetypeid", "bedroomcnt")


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct county land-use code texts."""
    return profile.distinct_values(_props(spark, base_dir), "propertycountylandusecode")


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe(_props(spark, base_dir), saved=True)


def _measures(spark: SparkSession, base_dir: str) -> DataFrame:
    props = _props(spark, base_dir)
    sales = read_table(spark, base_dir, SALES)
    return unpivot_values(props, ["taxvaluedollarcnt", "calculatedfinishedsquarefeet"]) \
        .unionByName(unpivot_values(sales, ["logerror"]))


def quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quantiles of tax value, finished area and log error."""
    return exact_quantiles_long(save_table(_measures(spark, base_dir), "measures"), ["attribute"], "value", QUANTILE_PROBS) \
        .select("attribute", "q", "value")


def approx_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quantiles of tax value, finished area and log error (rank error 1e-4 · n)."""
    long = _measures(spark, base_dir).filter(F.col("value").isNotNull())
    agg = long.groupBy("attribute").agg(F.percentile_approx("value", QUANTILE_PROBS, 10_000).alias("_a"))
    return agg.select("attribute", F.posexplode("_a").alias("_i", "value")).select(
        "attribute", F.element_at(F.array(*[F.lit(q) for q in QUANTILE_PROBS]), F.col("_i") + 1).alias("q"), "value")


def group_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean value, area, lot size and log error of sold properties per county code."""
    return profile.group_mean(property_acquire(spark, base_dir, descriptions=[]), "fips",
                              ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "logerror"])


def column_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total assessed values and taxes over all properties."""
    return profile.column_sums(read_table(spark, base_dir, "properties_2017"), [
        "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt", "taxvaluedollarcnt", "taxamount"])


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bedroom count against county code, zeros filled."""
    return profile.crosstab(_props(spark, base_dir), "bedroomcnt", "fips")


def summarize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long profile of the acquired properties."""
    return profile.summarize(property_acquire(spark, base_dir), max_distinct=10)


def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acquired rows numbered by tax value, largest first, NULL last, then id and log error."""
    acquired = property_acquire(spark, base_dir, descriptions=[]).select("id", "logerror", "taxvaluedollarcnt")
    order = [F.col("taxvaluedollarcnt").desc_nulls_last(), F.col("id").asc(), F.col("logerror").asc_nulls_last()]
    return global_positions(acquired, order).select("position", "id", "logerror", "taxvaluedollarcnt")


def head_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most valuable parcels, as a distributed top-k."""
    from pyspark.sql import Window

    top = relational.head_rows(_props(spark, base_dir).select("id", "parcelid", "taxvaluedollarcnt"),
                               [F.col("taxvaluedollarcnt").desc_nulls_last(), F.col("id").asc()], n)
    w = Window.orderBy(F.col("taxvaluedollarcnt").desc_nulls_last(), F.col("id").asc())
    return top.select(F.row_number().over(w).alias("position"), "id", "parcelid", "taxvaluedollarcnt")



# --- reference SQL (DuckDB) for the tests ------------------------------------------------

# The parcel table's columns and their SQL types, in table order.
PROPERTY_COLUMNS = [
    ("id", "bigint"), ("parcelid", "bigint"), ("airconditioningtypeid", "bigint"),
    ("architecturalstyletypeid", "bigint"), ("basementsqft", "double"), ("bathroomcnt", "double"),
    ("bedroomcnt", "double"), ("buildingclasstypeid", "bigint"), ("buildingqualitytypeid", "double"),
    ("calculatedbathnbr", "double"), ("decktypeid", "double"), ("finishedfloor1squarefeet", "double"),
    ("calculatedfinishedsquarefeet", "double"), ("finishedsquarefeet12", "double"),
    ("finishedsquarefeet13", "double"), ("finishedsquarefeet15", "double"), ("finishedsquarefeet50", "double"),
    ("finishedsquarefeet6", "double"), ("fips", "bigint"), ("fireplacecnt", "double"), ("fullbathcnt", "double"),
    ("garagecarcnt", "double"), ("garagetotalsqft", "double"), ("hashottuborspa", "string"),
    ("heatingorsystemtypeid", "bigint"), ("latitude", "double"), ("longitude", "double"),
    ("lotsizesquarefeet", "double"), ("poolcnt", "double"), ("poolsizesum", "double"), ("pooltypeid10", "double"),
    ("pooltypeid2", "double"), ("pooltypeid7", "double"), ("propertycountylandusecode", "string"),
    ("propertylandusetypeid", "bigint"), ("propertyzoningdesc", "string"), ("rawcensustractandblock", "double"),
    ("regionidcity", "bigint"), ("regionidcounty", "bigint"), ("regionidneighborhood", "bigint"),
    ("regionidzip", "bigint"), ("roomcnt", "double"), ("storytypeid", "bigint"), ("threequarterbathnbr", "double"),
    ("typeconstructiontypeid", "bigint"), ("unitcnt", "double"), ("yardbuildingsqft17", "double"),
    ("yardbuildingsqft26", "double"), ("yearbuilt", "double"), ("numberofstories", "double"),
    ("fireplaceflag", "string"), ("structuretaxvaluedollarcnt", "double"), ("taxvaluedollarcnt", "double"),
    ("assessmentyear", "double"), ("landtaxvaluedollarcnt", "double"), ("taxamount", "double"),
    ("taxdelinquencyflag", "string"), ("taxdelinquencyyear", "double"), ("censustractandblock", "double"),
]

_NUMERIC = [n for n, t in PROPERTY_COLUMNS if t != "string"]

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM properties_2017" for c in _NUMERIC)

COLUMN_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, count(DISTINCT {c}) AS n_distinct FROM properties_2017"
    for c, _ in PROPERTY_COLUMNS)

MISSING_PER_RECORD_SQL = "SELECT id, CAST(" + " + ".join(
    f"CAST({c} IS NULL AS INTEGER)" for c, _ in PROPERTY_COLUMNS) + " AS INTEGER) AS num_cols_missing FROM properties_2017"

SINGLE_UNIT_HOMES_SQL = """
SELECT * FROM properties_2017
WHERE propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276, 279)
  AND bedroomcnt > 0 AND bathroomcnt > 0 AND calculatedfinishedsquarefeet > 350
  AND (unitcnt <= 1 OR unitcnt IS NULL)
"""

PROPERTY_AGE_SQL = "SELECT id, yearbuilt, CAST(2017 AS DOUBLE) - yearbuilt AS age FROM properties_2017"

SAME_BATHS_SQL = "SELECT id, coalesce(bathroomcnt = calculatedbathnbr, false) AS same_baths FROM properties_2017"

TAX_RATE_SQL = """
SELECT id,
       CASE WHEN taxvaluedollarcnt <> 0 THEN taxamount * CAST(100 AS DOUBLE) / taxvaluedollarcnt END AS tax_rate_pct,
       CASE WHEN taxvaluedollarcnt <> 0 THEN landtaxvaluedollarcnt / taxvaluedollarcnt END AS land_share
FROM properties_2017
"""

TOP_VALUE_PARCELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY taxvaluedollarcnt DESC NULLS LAST, id) AS INTEGER) AS position,
       id, parcelid, taxvaluedollarcnt
FROM properties_2017 QUALIFY position <= 10
"""

BEDROOMS_BY_LAND_USE_SQL = """
SELECT propertylandusetypeid, bedroomcnt, count(*) AS count FROM properties_2017
WHERE propertylandusetypeid IS NOT NULL AND bedroomcnt IS NOT NULL GROUP BY 1, 2
"""

MEASURE_QUANTILES_SQL = """
WITH v AS (
  SELECT 'taxvaluedollarcnt' AS attribute, taxvaluedollarcnt AS value FROM properties_2017
  UNION ALL SELECT 'calculatedfinishedsquarefeet', calculatedfinishedsquarefeet FROM properties_2017
  UNION ALL SELECT 'logerror', logerror FROM predictions_2017)
SELECT attribute, unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS q,
       unnest(quantile_cont(value, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])) AS value
FROM v WHERE value IS NOT NULL GROUP BY attribute
"""

TAX_VALUE_OUTLIERS_SQL = """
WITH f AS (SELECT quantile_cont(taxvaluedollarcnt, 0.75)
                  + 1.5 * (quantile_cont(taxvaluedollarcnt, 0.75) - quantile_cont(taxvaluedollarcnt, 0.25)) AS upper
           FROM properties_2017)
SELECT id, parcelid, taxvaluedollarcnt, CAST(upper AS DOUBLE) AS upper FROM properties_2017, f
WHERE taxvaluedollarcnt > upper
"""

CODE_FREQUENCIES_SQL = """
WITH long AS (
  SELECT 'propertylandusetypeid' AS attribute, CAST(propertylandusetypeid AS VARCHAR) AS value FROM properties_2017
  UNION ALL SELECT 'propertyzoningdesc', propertyzoningdesc FROM properties_2017
  UNION ALL SELECT 'fips', CAST(fips AS VARCHAR) FROM properties_2017),
c AS (SELECT attribute, value, count(*) AS count FROM long GROUP BY attribute, value)
SELECT attribute, value, count,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

LAND_USE_CODE_TEXTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY propertycountylandusecode) AS INTEGER) AS position, propertycountylandusecode
FROM (SELECT DISTINCT propertycountylandusecode FROM properties_2017 WHERE propertycountylandusecode IS NOT NULL)
"""

BEDROOMS_BY_COUNTY_SQL = """
WITH b AS (SELECT DISTINCT bedroomcnt FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND fips IS NOT NULL),
     f AS (SELECT DISTINCT fips FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND fips IS NOT NULL),
     c AS (SELECT bedroomcnt, fips, count(*) AS n FROM properties_2017
           WHERE bedroomcnt IS NOT NULL AND fips IS NOT NULL GROUP BY 1, 2)
SELECT b.bedroomcnt, f.fips, coalesce(c.n, 0) AS count
FROM b CROSS JOIN f LEFT JOIN c ON c.bedroomcnt = b.bedroomcnt AND c.fips = f.fips
"""

FILLED_PROPERTY_STATS_SQL = """
WITH s AS (SELECT quantile_cont(lotsizesquarefeet, 0.5) AS lot, quantile_cont(yearbuilt, 0.5) AS yb,
                  avg(calculatedfinishedsquarefeet) AS area FROM properties_2017)
SELECT id, coalesce(lotsizesquarefeet, lot) AS lotsizesquarefeet, coalesce(yearbuilt, yb) AS yearbuilt,
       coalesce(calculatedfinishedsquarefeet, area) AS calculatedfinishedsquarefeet
FROM properties_2017, s
"""

TREATED_VALUES_SQL = """
WITH s AS (SELECT quantile_cont(calculatedfinishedsquarefeet, 0.25) AS q1,
                  quantile_cont(calculatedfinishedsquarefeet, 0.5) AS med,
                  quantile_cont(calculatedfinishedsquarefeet, 0.75) AS q3 FROM properties_2017)
SELECT id, ln(1 + taxvaluedollarcnt) AS log_taxvalue,
       CASE WHEN calculatedfinishedsquarefeet < q1 - 1.5 * (q3 - q1)
              OR calculatedfinishedsquarefeet > q3 + 1.5 * (q3 - q1) THEN med
            ELSE calculatedfinishedsquarefeet END AS area_treated
FROM properties_2017, s
"""
