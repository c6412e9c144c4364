"""Building, storing and reopening the star schema.

``build_star`` is lazy: it returns the seven DataFrames of a load (five
dimensions, the fact and the rejects) as one plan over the staged lines.
Only the lookups from text to keys are stored on the way, because their size
decides how Spark joins them. ``write_star`` stores the tables
as Parquet in a fresh folder and ``read_star`` reopens them, so reports scan
stored columns (pruned, with pushed filters) instead of recomputing the load.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from pathlib import Path
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.operators.spelling import spelling_map
from orderdeck.operators.versions import latest_of_repeated
from orderdeck.plans import dimensions as D
from orderdeck.plans.lines import ORDER_TS, SHIP_TS, prepare_lines, with_reasons
from orderdeck.session import fresh_location, shared_root
from orderdeck.sources.storage import move_into_place, path_exists, persist_table, remove_own_folder

TABLE_NAMES = {
    "dim_date": "DimDate",
    "dim_customer": "DimCustomer",
    "dim_product": "DimProduct",
    "dim_region": "DimRegion",
    "dim_shipping": "DimShipping",
    "fact": "FactOrders",
    "rejects": "Rejects",
}


@dataclass(frozen=True)
class Star:
    """The tables of one warehouse load."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_region: DataFrame
    dim_shipping: DataFrame
    fact: DataFrame
    rejects: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Table name -> DataFrame, under the warehouse's table names."""
        return {TABLE_NAMES[f.name]: getattr(self, f.name) for f in fields(self)}

    def register_views(self) -> None:
        """Expose every table as a temporary view for ``spark.sql`` users."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def replace(self, **changes: DataFrame) -> "Star":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Star(**values)


def fact_from_lines(valid: DataFrame, region_lookup: DataFrame,
                    mode_lookup: DataFrame) -> DataFrame:
    """Fact rows of loadable lines: surrogate keys resolved, measures copied."""
    return fact_rows(valid.join(region_lookup, S.GEO_COLUMNS).join(mode_lookup, "ShippingMode"))


def fact_rows(keyed: DataFrame, *also: str) -> DataFrame:
    """The fact's columns of lines that have their surrogate keys, and the columns ``also``."""
    return keyed.select(
        "OrderItemId", "OrderId", "OrderDateKey", "ShipDateKey", "CustomerId",
        "ProductCardId", "RegionKey", "ShippingModeKey", "OrderStatus",
        F.col("Type").alias("PaymentType"),
        "DaysForShippingReal", "DaysForShipmentScheduled",
        F.col("DaysForShippingReal").alias("DeliveryDays"),
        F.col("LateDeliveryRisk").alias("IsLateDelivery"),
        "DeliveryStatus", "Sales", "OrderItemTotal", "OrderProfitPerOrder",
        "OrderItemProfitRatio", "OrderItemDiscount", "OrderItemDiscountRate",
        "OrderItemQuantity", "OrderItemProductPrice", "SalesPerCustomer", *also,
    )


def rejects_from_lines(prepared: DataFrame) -> DataFrame:
    return (prepared.where(F.col("Reason").isNotNull())
                    .select("OrderItemId", "extracted_at", "extract_file", "Reason"))


# Columns of the prepared lines the star needs; the rest of staging (email,
# password, street, coordinates, descriptions) never leaves staging.
_STAR_INPUT = sorted(set(
    ["OrderItemId", "OrderId", "extracted_at", "extract_file", "Type",
     "CustomerId", "ProductCardId", "OrderStatus", "LateDeliveryRisk",
     "DaysForShippingReal", "DaysForShipmentScheduled", "DeliveryStatus",
     "Sales", "OrderItemTotal", "OrderProfitPerOrder", "OrderItemProfitRatio",
     "OrderItemDiscount", "OrderItemDiscountRate", "OrderItemQuantity",
     "OrderItemProductPrice", "SalesPerCustomer", "ShippingMode",
     "OrderDateKey", "ShipDateKey", ORDER_TS, SHIP_TS, "Reason"]
    + S.GEO_COLUMNS + S.CUSTOMER_ATTRIBUTES + S.PRODUCT_ATTRIBUTES))


@dataclass(frozen=True)
class LoadParts:
    """Intermediate tables of a load, kept for audits of that load.

    ``prepared`` holds the latest line versions with parsed dates and a
    reject ``Reason``; ``mapping`` the spelling classes of the canonical
    text columns; the lookups map raw text to surrogate keys.
    """

    prepared: DataFrame
    mapping: DataFrame
    region_members: DataFrame
    region_lookup: DataFrame
    dim_shipping: DataFrame
    mode_lookup: DataFrame


def build_parts(order_lines: DataFrame, start: dt.date = S.CALENDAR_START,
                end: dt.date = S.CALENDAR_END, workdir: str | None = None) -> LoadParts:
    """Prepared lines, spelling classes and key lookups of ``order_lines``.

    With ``workdir`` the prepared lines are written there once and read
    back, so the dimensions, fact and rejects do not each recompute the
    latest versions.
    """
    if workdir is None:
        return parts_from_prepared(prepare_lines(order_lines, start, end).select(*_STAR_INPUT))
    latest = latest_of_repeated(order_lines, f"{workdir}/_repeated")
    prepared = with_reasons(latest, start, end).select(*_STAR_INPUT)
    return parts_from_prepared(persist_table(prepared, f"{workdir}/_prepared"))


def parts_from_prepared(prepared: DataFrame) -> LoadParts:
    """Spelling classes and key lookups of already prepared lines.

    The spelling map and the region lookup are aggregates of the lines
    (one row per distinct spelling or geography tuple). They are stored, so
    Spark knows their size in bytes and broadcasts them only if that is small.
    """
    spark = prepared.sparkSession
    mapping = persist_table(spelling_map(prepared, S.CANONICAL_COLUMNS), fresh_location(spark, "spellings"))
    members, region_lookup = D.region_members(prepared, mapping)
    dim_shipping, mode_lookup = D.shipping_members(mapping)
    return LoadParts(prepared=prepared, mapping=mapping, region_members=members,
                     region_lookup=persist_table(region_lookup, fresh_location(spark, "region-lookup")),
                     dim_shipping=dim_shipping,
                     mode_lookup=persist_table(mode_lookup, fresh_location(spark, "mode-lookup")))


def star_from_parts(parts: LoadParts, start: dt.date = S.CALENDAR_START,
                    end: dt.date = S.CALENDAR_END) -> Star:
    prepared = parts.prepared
    spark = prepared.sparkSession
    valid = prepared.where(F.col("Reason").isNull())
    return Star(
        dim_date=D.dim_date(spark, start, end),
        dim_customer=D.dim_customer(prepared),
        dim_product=D.dim_product(prepared),
        dim_region=D.dim_region_from(parts.region_members),
        dim_shipping=parts.dim_shipping,
        fact=fact_from_lines(valid, parts.region_lookup, parts.mode_lookup),
        rejects=rejects_from_lines(prepared),
    )


def build_star(order_lines: DataFrame, start: dt.date = S.CALENDAR_START,
               end: dt.date = S.CALENDAR_END) -> Star:
    """The star schema of ``order_lines`` (staged lines with extract columns)."""
    return star_from_parts(build_parts(order_lines, start, end), start, end)


def store_dimensions(star: Star, location: str) -> Star:
    """Write the dimensions under ``location``; the star returned reads them from there instead of building them again."""
    return star.replace(**{field: persist_table(getattr(star, field), f"{location}/{name}")
                           for field, name in TABLE_NAMES.items() if field.startswith("dim_")})


def write_lines(star: Star, location: str) -> None:
    """Write the fact, partitioned by order year, and the rejects under ``location``.

    Each task sorts its fact rows by day and writes a file per year, so date
    filters skip directories and, within files, pages. No fact row is moved
    for that. Rows are sorted by year first, the order that the partitioned
    write needs, or Spark would sort them again.
    """
    (star.fact.withColumn("OrderYear", F.floor(F.col("OrderDateKey") / 10000).cast("int"))
         .sortWithinPartitions("OrderYear", "OrderDateKey", "OrderItemId")
         .write.mode("overwrite").partitionBy("OrderYear").parquet(f"{location}/{TABLE_NAMES['fact']}"))
    star.rejects.write.mode("overwrite").parquet(f"{location}/{TABLE_NAMES['rejects']}")


def write_star(star: Star, location: str) -> None:
    """Write every table under ``location``."""
    write_lines(store_dimensions(star, location), location)


def load_star(order_lines: DataFrame, location: str, start: dt.date = S.CALENDAR_START,
              end: dt.date = S.CALENDAR_END, keep_lines: bool = False) -> LoadParts:
    """Build the star of ``order_lines`` and write it under ``location``.

    The prepared lines are stored once beside the output and read by every
    table of the load. With ``keep_lines`` they stay there (as
    ``_work/_prepared``) for audits and histories of the same load;
    otherwise the scratch folder is removed after the write.
    """
    work = f"{location}/_work"
    parts = build_parts(order_lines, start, end, workdir=work)
    write_star(star_from_parts(parts, start, end), location)
    if not keep_lines:
        remove_own_folder(order_lines.sparkSession, work)
    return parts


def read_star(spark: SparkSession, location: str) -> Star:
    """Reopen a star written by :func:`write_star`."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{location}/{name}")

    fact = read("FactOrders")
    return Star(
        dim_date=read("DimDate"), dim_customer=read("DimCustomer"),
        dim_product=read("DimProduct"), dim_region=read("DimRegion"),
        dim_shipping=read("DimShipping"),
        fact=fact.select(*S.FACT_COLUMNS, "OrderYear"),
        rejects=read("Rejects"),
    )


# ---------------------------------------------------------------------------
# Reusing one stored load per input


def _code_digest() -> str:
    """A digest of this package's source, so a stored load is never reused
    by code that would build it differently."""
    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha256()
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:16]


def input_signature(spark: SparkSession, paths: list[str], extra: dict) -> str:
    """A digest of the input files (name, size, modification time), the
    options and the package source."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    listing = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            listing.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    listing.sort()
    blob = json.dumps({"files": listing, "options": extra, "code": _code_digest()}, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def stored_star(spark: SparkSession, source_dir: str, start: dt.date = S.CALENDAR_START,
                end: dt.date = S.CALENDAR_END) -> Star:
    """The star of ``source_dir``/order_lines, built once and stored.

    The load is keyed by a digest of the input files and the calendar, and
    kept under the shared root, so every report over the same input reads
    the same stored tables. A load is written to a fresh folder and only
    then moved into place, so readers never see half a load.
    """
    from orderdeck.sources.tables import read_order_lines, table_path

    src = table_path(source_dir, "order_lines")
    sig = input_signature(spark, [src], {"start": start, "end": end})
    target = f"{shared_root(spark)}/orderdeck/stars/{sig}"
    if not path_exists(spark, target + "/_PUBLISHED"):
        built = fresh_location(spark, "building")
        load_star(read_order_lines(spark, source_dir), built, start, end, keep_lines=True)
        spark.createDataFrame([(sig,)], "signature string").write.mode("overwrite").json(
            built + "/_PUBLISHED")
        if not move_into_place(spark, built, target) and not path_exists(spark, target + "/_PUBLISHED"):
            target = built
    return read_star(spark, target)


def stored_lines(spark: SparkSession, source_dir: str, start: dt.date = S.CALENDAR_START,
                 end: dt.date = S.CALENDAR_END) -> DataFrame:
    """The prepared latest line versions kept with the stored star of ``source_dir``."""
    from orderdeck.sources.tables import table_path

    stored_star(spark, source_dir, start, end)
    sig = input_signature(spark, [table_path(source_dir, "order_lines")], {"start": start, "end": end})
    target = f"{shared_root(spark)}/orderdeck/stars/{sig}"
    return spark.read.parquet(f"{target}/_work/_prepared")

