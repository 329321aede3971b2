"""The raw store x product x day panel: declared schema, scope and current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.functions.numeric import nan_to_null

HOURS = 24

# Cities inside the analysed scope, by default ids 0 to 17.
DEFAULT_CITIES = tuple(range(18))

PANEL_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("management_group_id", T.LongType()),
    T.StructField("first_category_id", T.LongType()),
    T.StructField("second_category_id", T.LongType()),
    T.StructField("third_category_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("dt", T.StringType()),
    T.StructField("sale_amount", T.DoubleType()),
    T.StructField("hours_sale", T.ArrayType(T.DoubleType())),
    T.StructField("stock_hour6_22_cnt", T.IntegerType()),
    T.StructField("hours_stock_status", T.ArrayType(T.LongType())),
    T.StructField("discount", T.DoubleType()),
    T.StructField("holiday_flag", T.IntegerType()),
    T.StructField("activity_flag", T.IntegerType()),
    T.StructField("precpt", T.DoubleType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("avg_wind_level", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

REQUIRED_COLUMNS = tuple(f.name for f in PANEL_SCHEMA.fields)
DOUBLE_COLUMNS = ("sale_amount", "discount", "precpt", "avg_temperature", "avg_humidity",
                  "avg_wind_level")
WEATHER_COLUMNS = ("precpt", "avg_temperature", "avg_humidity", "avg_wind_level")

# Columns the fact roll-up reads; everything else is pruned at the scan.
FACT_INPUT_COLUMNS = ("city_id", "store_id", "product_id", "dt", "sale_amount", "hours_sale",
                      "stock_hour6_22_cnt", "hours_stock_status", "discount", "holiday_flag",
                      "activity_flag", "precpt", "avg_temperature", "avg_humidity",
                      "avg_wind_level", "ingested_at")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def missing_columns(panel: DataFrame) -> list[str]:
    """Required panel columns absent from the input (a schema check, no data is read)."""
    present = set(panel.columns)
    return [c for c in REQUIRED_COLUMNS if c not in present]


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read raw panel Parquet with the declared schema.

    The declared schema would read a column that the files lack as null, so the files' own
    schema is checked first; a panel without all required columns is refused.
    """
    missing = missing_columns(spark.read.parquet(path))
    if missing:
        raise ValueError(f"panel is missing required columns: {missing}")
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def strict_date(col: Column) -> Column:
    """Parse ``YYYY-MM-DD`` text strictly; anything else (slashes, padding, empty) is null."""
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def hourly_ok(col: Column) -> Column:
    """True when an hourly array is present and has exactly 24 elements."""
    return F.coalesce(F.size(col) == HOURS, F.lit(False))


def normalize_scalars(panel: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column (arrays are left as they are)."""
    out = panel
    for name in DOUBLE_COLUMNS:
        if name in panel.columns:
            out = out.withColumn(name, nan_to_null(F.col(name)))
    return out


def normalize_missing(panel: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column and every element of ``hours_sale``."""
    out = panel
    for name in DOUBLE_COLUMNS:
        if name in panel.columns:
            out = out.withColumn(name, nan_to_null(F.col(name)))
    if "hours_sale" in panel.columns:
        out = out.withColumn("hours_sale", F.transform("hours_sale", nan_to_null))
    return out


def scoped_rows(panel: DataFrame, cities=DEFAULT_CITIES) -> DataFrame:
    """Rows with a strictly parsed ``dt`` (now a DATE) and a city in scope, repeats kept.

    A ``dt`` that is a DATE already is taken as it is.
    """
    cols = [c for c in FACT_INPUT_COLUMNS if c in panel.columns]
    parsed = isinstance(panel.schema["dt"].dataType, T.DateType)
    return (panel.select(*cols)
            .filter(F.col("city_id").isin(list(cities)))
            .withColumn("dt", F.col("dt") if parsed else strict_date(F.col("dt")))
            .filter(F.col("dt").isNotNull()))


def _narrow_status(rows: DataFrame) -> DataFrame:
    """Keep hourly stock flags in one byte each, in ``__flags``, where all of an array's values fit."""
    if "hours_stock_status" not in rows.columns:
        return rows
    status = F.col("hours_stock_status")
    fits = F.coalesce((F.array_min(status) >= -128) & (F.array_max(status) <= 127), F.lit(False))
    return rows.withColumns({"__flags": F.when(fits, status.cast("array<tinyint>")), "hours_stock_status": F.when(~fits, status)})


def _widen_status(rows: DataFrame) -> DataFrame:
    """Undo `_narrow_status`."""
    if "__flags" not in rows.columns:
        return rows
    return rows.withColumn("hours_stock_status", F.coalesce(F.col("__flags").cast("array<bigint>"), "hours_stock_status")).drop("__flags")


def current_rows(panel: DataFrame, cities=DEFAULT_CITIES) -> DataFrame:
    """The panel rows that count: strict dates, cities in scope, latest delivery only.

    ``dt`` becomes a DATE. For each (store_id, product_id, dt) only the row with the latest
    ``ingested_at`` is kept, so exact repeats and superseded corrections never count twice.
    The ``row_number() == 1`` filter is planned as a partial group limit before the shuffle,
    so a group of many copies collapses on the map side. Both sides sort whole rows, so the hourly
    stock flags take one byte each meanwhile. NaN in the double columns is turned
    into null; NaN inside ``hours_sale`` is left to the readers of single hours (see
    :func:`normalize_missing` for a row-level copy with every NaN replaced).
    """
    latest = Window.partitionBy("store_id", "product_id", "dt").orderBy(F.col("ingested_at").desc())
    dedup = (_narrow_status(scoped_rows(panel, cities)).withColumn("__rn", F.row_number().over(latest))
             .filter(F.col("__rn") == 1).drop("__rn"))
    return normalize_scalars(_widen_status(dedup))


def sort_deliveries(panel: DataFrame, cities=DEFAULT_CITIES) -> DataFrame:
    """Every delivered row with what became of it, in one pass over the panel.

    ``arrival`` is rejected for rows with a malformed date or a city out of scope. Of the others, the first
    version of a store, product and date is new, later versions are corrected, and further copies of a version are
    repeated. ``state`` is current for one copy of the latest version, superseded for the rest, or rejected.
    """
    accepted = F.coalesce(strict_date(F.col("dt")).isNotNull() & F.col("city_id").isin(list(cities)), F.lit(False))
    # Rejected rows need no comparison, so they are spread by their content.
    spread = F.when(~accepted, F.xxhash64("city_id", "ingested_at", "sale_amount"))
    versions = Window.partitionBy("store_id", "product_id", "dt", "__spread")
    before = F.lag("ingested_at").over(versions.orderBy("ingested_at"))
    arrival = (F.when(~F.col("__accepted"), "rejected").when(before.isNull(), "new")
               .when(before == F.col("ingested_at"), "repeated").otherwise("corrected"))
    latest = F.col("ingested_at") == F.max("ingested_at").over(versions)
    return (panel.withColumns({"__accepted": accepted, "__spread": spread})
            .withColumns({"arrival": arrival, "__latest": latest})
            .withColumn("state", F.when(F.col("arrival") == "rejected", "rejected")
                        .when(F.col("__latest") & (F.col("arrival") != "repeated"), "current").otherwise("superseded"))
            .drop("__accepted", "__spread", "__latest"))


def load_current_panel(spark: SparkSession, base: str, cities=DEFAULT_CITIES) -> DataFrame:
    """Current panel rows from ``store_panel`` under ``base``."""
    return current_rows(read_panel(spark, table_path(base, "store_panel")), cities)
