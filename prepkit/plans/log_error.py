"""Jobs on the log error of value estimates: what goes with it, how well home attributes predict it,
and whether it clusters by location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.operators import features, hypothesis, regression, relational
from prepkit.operators.neighbours import nearest_points
from prepkit.operators.quantiles import exact_quantiles_long, wide_quantiles
from prepkit.plans.property import LOT_SIZE_FILL, property_acquire, property_wrangle
from prepkit.session import save_table
from prepkit.sources.tables import read_table

SPLIT_SEED = 123
HOME_FEATURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt",
                 "taxvaluedollarcnt"]
EARTH_RADIUS_M = 6_371_008.8
NEIGHBOURS = 5


def compare_groups(homes: DataFrame, value: str, comparisons: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Welch's test of ``value`` between two groups of rows for every named comparison, in one pass.

    A row may belong to groups of several comparisons. Each comparison has its row, even without homes.
    """
    sides = [F.struct(F.lit(name).alias("comparison"), F.when(a, "a").when(b, "b").alias("_g"))
             for name, (a, b) in comparisons.items()]
    groups = homes.select(F.col(value).alias("_x"), F.explode(F.array(*sides)).alias("_side")) \
        .select("_x", "_side.*").filter("_g is not null")
    names = homes.sparkSession.createDataFrame([(name,) for name in comparisons], "comparison string")
    return names.join(hypothesis.welch_by(groups, "comparison"), "comparison", "left") \
        .withColumns({n: F.coalesce(n, F.lit(0)) for n in ("n_a", "n_b")})


def questions(homes: DataFrame) -> DataFrame:
    """Do price, extreme prices, age, a bed and bath mismatch or the county go with higher errors?"""
    homes = save_table(homes.select("taxvaluedollarcnt", "yearbuilt", "bedroomcnt", "bathroomcnt", "county", "logerror"),
                       "homes")
    at = wide_quantiles(homes, ["taxvaluedollarcnt", "yearbuilt"], [0.25, 0.5, 0.75])
    price, year, county = F.col("taxvaluedollarcnt"), F.col("yearbuilt"), F.col("county")
    apart = F.abs(F.col("bedroomcnt") - F.col("bathroomcnt"))

    def split(condition: Column) -> tuple[Column, Column]:
        return condition, ~condition

    return compare_groups(homes, "logerror", {
        "price": split(price > at["taxvaluedollarcnt", 0.5][0]),
        "price_extremes": split((price < at["taxvaluedollarcnt", 0.25][0]) | (price > at["taxvaluedollarcnt", 0.75][0])),
        "age": split(year < at["yearbuilt", 0.5][0]),
        "bed_bath": (apart >= 2, apart == 0),
        "los_angeles_orange": (county == "Los_Angeles", county == "Orange"),
        "los_angeles_ventura": (county == "Los_Angeles", county == "Ventura"),
        "orange_ventura": (county == "Orange", county == "Ventura")})


def error_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return questions(property_wrangle(spark, base_dir))


def error_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log error of every cleaned home as predicted from its attributes, beside the mean of the
    training homes as a baseline."""
    homes = property_wrangle(spark, base_dir).select("parcelid", "transactiondate", *HOME_FEATURES, "logerror")
    split = save_table(features.split_three_way(homes, seed=SPLIT_SEED), "split-homes")
    model = regression.fit_least_squares(split.filter("split = 'train'"), "logerror", HOME_FEATURES)
    return split.withColumns({"predicted": model.predict(), "baseline": F.lit(model.mean).cast("double")})


def error_model_quality(predictions: DataFrame) -> DataFrame:
    """(split, rows, predicted, baseline): root mean squared errors of the model and the baseline."""
    return regression.root_mean_squared_errors(predictions, "logerror", ["predicted", "baseline"], "split")


def unsold_error_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast log error of each single-unit home without a recorded sale."""
    model = regression.fit_least_squares(property_wrangle(spark, base_dir), "logerror", HOME_FEATURES)
    homes = relational.single_unit_lenient(read_table(spark, base_dir, "properties_2017"))
    sold = read_table(spark, base_dir, "predictions_2017").select("parcelid").distinct()
    return homes.join(sold, "parcelid", "left_anti") \
        .withColumn("lotsizesquarefeet", F.coalesce("lotsizesquarefeet", F.lit(LOT_SIZE_FILL))) \
        .select("id", "parcelid", model.predict().alias("predicted"))


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two places given in degrees, accurate for near places too."""
    lat_a, lon_a, lat_b, lon_b = map(F.radians, (lat_a, lon_a, lat_b, lon_b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return F.asin(F.least(F.sqrt(h), F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def nearest_homes(sold: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other homes of each home among rows (id, parcelid, latitude, longitude, logerror).

    Homes at one place are represented by at most k + 1 of them, so a crowded place costs no more than any
    other. Places are searched as points on the unit sphere, where nearer in a straight line is nearer along
    the surface.
    """
    homes = save_table(sold.groupBy("parcelid").agg(
        F.min(F.struct("id", "latitude", "longitude")).alias("at"), F.avg("logerror").alias("error"))
        .select("parcelid", "at.latitude", "at.longitude", "error"), "homes")
    place = ["latitude", "longitude"]
    few = homes.withColumn("_at", F.row_number().over(Window.partitionBy(*place).orderBy("parcelid"))).filter(F.col("_at") <= k + 1)
    # Saved, so that the numbers of the places stay the same.
    places = save_table(few.groupBy(*place).agg(F.collect_list(F.struct("parcelid", "error")).alias("homes"))
                        .withColumn("place", F.monotonically_increasing_id()), "places")
    lat, lon = F.radians(F.col("latitude") / 1e6), F.radians(F.col("longitude") / 1e6)
    points = places.select("place", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    pairs = nearest_points(points, points, "place", ["x", "y", "z"], k + 1).select("key", "near")
    here = places.select(F.col("place").alias("key"), *[F.col(c).alias(f"_{c}") for c in place])
    metres = great_circle_m(*(F.col(c) / 1e6 for c in ("_latitude", "_longitude", "latitude", "longitude")))
    near = pairs.join(here, "key").join(places.withColumnRenamed("place", "near"), "near") \
        .select("_latitude", "_longitude", metres.alias("distance_m"), F.explode("homes").alias("home"))
    closest = Window.partitionBy("_latitude", "_longitude").orderBy("distance_m", "home.parcelid")
    around = near.withColumn("_at", F.row_number().over(closest)).filter(F.col("_at") <= k + 1) \
        .groupBy("_latitude", "_longitude").agg(F.array_sort(F.collect_list(F.struct("_at", "distance_m", "home"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["home"]["parcelid"] != F.col("parcelid")), 1, k)
    return homes.join(around, (F.col("latitude") == F.col("_latitude")) & (F.col("longitude") == F.col("_longitude"))) \
        .select("parcelid", F.posexplode(others).alias("_i", "_n")) \
        .select("parcelid", (F.col("_i") + 1).alias("rank"), F.col("_n.home.parcelid").alias("neighbour_parcelid"),
                "_n.distance_m", F.col("_n.home.error").alias("neighbour_logerror"))


def nearest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other sold homes of every sold home, with their log errors."""
    return nearest_homes(property_acquire(spark, base_dir, descriptions=[]))


LOCATION_LEVELS = [[], ["fips"], ["fips", "regionidcity"], ["fips", "regionidcity", "month"]]


def location_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold homes with median tax value and log error per county, city and month, and at every level
    above. ``level`` tells subtotals from groups whose county or city is unknown."""
    sold = property_acquire(spark, base_dir, descriptions=[]).withColumn("month", F.left("transactiondate", F.lit(7)))
    place = LOCATION_LEVELS[-1]
    kinds = {c: sold.schema[c].dataType for c in place}
    levels = F.array(*[F.struct(F.lit(i).alias("level"), *[(F.col(c) if c in used else F.lit(None).cast(kinds[c])).alias(c)
                                                          for c in place]) for i, used in enumerate(LOCATION_LEVELS)])
    # A group is named by its text, in which an absent place is a value like any other.
    rows = save_table(sold.select("parcelid", "taxvaluedollarcnt", "logerror", F.explode(levels).alias("group"))
                      .withColumn("name", F.to_json("group")), "levels")
    counts = rows.groupBy("name", "group").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("parcelid").alias("homes"))
    for column, name in (("taxvaluedollarcnt", "median_taxvalue"), ("logerror", "median_logerror")):
        medians = exact_quantiles_long(rows, ["name"], column, [0.5]).select("name", F.col("value").alias(name))
        counts = counts.join(medians, "name", "left")
    return counts.select("group.*", "rows", "homes", "median_taxvalue", "median_logerror")
