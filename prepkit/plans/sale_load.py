"""Loading delivered sale lines into the table of recorded sales.

Of all good lines for a parcel and date, the one from the latest delivery counts. It replaces whatever was
recorded for them. The table remembers which line that was, so deliveries may come in any order, one by one
or together, and loading one again changes nothing. Lines without a parcel or a real date are put aside
as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.plans.sales import iso_date
from prepkit.session import save_table, scratch_path
from prepkit.sources.tables import read_table
from prepkit.sources.versions import VersionedTable, part_of, touched_parts

SALE = ["parcelid", "transactiondate"]
SALE_SCHEMA = "parcelid long, transactiondate string, logerror double, recorded boolean, batch_no long, line_id long"
LINE_SCHEMA = "line_id long, batch_no long, parcelid long, logerror double, transactiondate string"


class SaleTable:
    """Sales below ``root``, with the lines that could not be loaded beside them."""

    def __init__(self, spark: SparkSession, root: str):
        self.sales = VersionedTable(spark, f"{root}/sales", SALE_SCHEMA)
        self.refused = VersionedTable(spark, f"{root}/refused", LINE_SCHEMA)

    def start(self, recorded: DataFrame) -> None:
        """Take over recorded sales, exact repeats once."""
        rows = recorded.select(*SALE, "logerror").distinct()
        self.sales.publish(rows.selectExpr("*", "true recorded", "bigint(null) batch_no", "bigint(null) line_id")
                           .withColumn("part", part_of("parcelid")), version=0)

    def load(self, lines: DataFrame) -> None:
        """Apply delivered lines. Only parts of the table that hold their parcels are read and written."""
        lines = save_table(lines.select("line_id", "batch_no", "parcelid", "logerror", "transactiondate")
                           .withColumns({"good": F.col("parcelid").isNotNull() & iso_date(F.col("transactiondate")).isNotNull(),
                                         "part": part_of("parcelid")}), "lines")
        bad = lines.filter("not good").drop("good")
        if not bad.isEmpty():
            self.refused.publish(bad)
        newest = save_table(lines.filter("good").groupBy("part", *SALE)
                            .agg(F.max(F.struct("batch_no", "line_id", "logerror")).alias("line"))
                            .select("part", *SALE, "line.*").withColumn("recorded", F.lit(False)), "newest")
        touched = touched_parts(newest)
        if touched:
            current = self.sales.current(touched).withColumn("part", part_of("parcelid"))
            self.sales.publish(self._merged(current.unionByName(newest)))

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        sale = Window.partitionBy(*SALE)
        line = F.struct("batch_no", "line_id")
        latest = F.max(F.when(F.col("batch_no").isNotNull(), line)).over(sale)
        return rows.withColumns({"_latest": latest, "recorded": F.max("recorded").over(sale)}) \
            .filter(F.col("_latest").isNull() | (F.col("_latest") == line)).drop("_latest").distinct()

    def current(self) -> DataFrame:
        """The updated sales. ``status`` tells sales kept as recorded from corrected and new ones."""
        status = F.when(F.col("batch_no").isNull(), "kept").when(F.col("recorded"), "corrected").otherwise("new")
        return self.sales.current().select(*SALE, "logerror", status.alias("status"))

    def quarantine(self) -> DataFrame:
        """The lines that could not be loaded, with their original values."""
        return self.refused.all_rows().drop("version", "part").distinct()


def sale_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded sales after all deliveries, kept as a table in the shared scratch folder."""
    table = SaleTable(spark, scratch_path(spark, "sale-table"))
    table.start(read_table(spark, base_dir, "predictions_2017"))
    table.load(read_table(spark, base_dir, "sale_deliveries"))
    return table.current()


UPDATED_SALES_SQL = """
WITH good AS (
  SELECT * FROM sale_deliveries WHERE parcelid IS NOT NULL
    AND regexp_full_match(transactiondate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND transactiondate NOT LIKE '0000%' AND try_strptime(transactiondate, '%Y-%m-%d') IS NOT NULL),
latest AS (
  SELECT parcelid, transactiondate, logerror FROM good
  QUALIFY row_number() OVER (PARTITION BY parcelid, transactiondate ORDER BY batch_no DESC, line_id DESC) = 1),
old AS (SELECT DISTINCT parcelid, transactiondate, logerror FROM predictions_2017),
dates AS (SELECT DISTINCT parcelid, transactiondate, true AS known FROM old)
SELECT old.*, 'kept' AS status FROM old ANTI JOIN latest USING (parcelid, transactiondate)
UNION ALL
SELECT latest.*, CASE WHEN known THEN 'corrected' ELSE 'new' END FROM latest LEFT JOIN dates USING (parcelid, transactiondate)
"""
