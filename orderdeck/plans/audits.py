"""Profiling and integrity audits of staged lines and of a load.

Each audit returns the violations (or the profile) as a DataFrame instead of
failing row by row, so a load can refuse, quarantine or merely report.
Wide profiles are computed as one aggregation pass with one expression per
column, then unpivoted, rather than one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderdeck import schema as S
from orderdeck.functions.dates import parse_us_datetime
from orderdeck.functions.rows import null_flags, row_digest
from orderdeck.operators.totals import attach_totals
from orderdeck.operators.spelling import spelling_map
from orderdeck.operators.versions import latest_line_versions
from orderdeck.plans.lines import with_date_keys
from orderdeck.plans.star import LoadParts, Star


def _unpivot_row(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.unpivot([], names, name_col, value_col)


def geo_cardinality(order_lines: DataFrame) -> DataFrame:
    """Distinct names (case and accents ignored) per geography level."""
    classes = spelling_map(order_lines, S.GEO_COLUMNS).select("ColumnName", "Fold").distinct()
    labels = dict(zip(S.GEO_COLUMNS, ["Markets", "Regions", "Countries", "States", "Cities"]))
    return classes.agg(*[F.count_if(F.col("ColumnName") == c).alias(label)
                         for c, label in labels.items()])


def check_unique(order_lines: DataFrame) -> DataFrame:
    """Order-line ids held by several rows: rows, distinct rows, extracts.

    Rows are compared by a digest of all their columns, so none is shuffled whole.
    """
    copies = (order_lines.select("OrderItemId", "extracted_at", row_digest(order_lines.columns).alias("_row"))
                         .groupBy("OrderItemId", "extracted_at", "_row").agg(F.count(F.lit(1)).alias("_n")))
    return (copies.groupBy("OrderItemId")
                  .agg(F.sum("_n").alias("RowCount"),
                       F.count(F.lit(1)).alias("DistinctRows"),
                       F.countDistinct("extracted_at").alias("Extracts"))
                  .where(F.col("RowCount") >= 2))


NOT_NULL_COLUMNS = ["OrderId", "CustomerId", "ProductCardId", "ShippingMode",
                    *S.GEO_COLUMNS, "OrderDateKey", "ShipDateKey"]


def check_not_null(prepared: DataFrame) -> DataFrame:
    """NULL counts of the columns the star requires, over latest versions."""
    counts = prepared.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_COLUMNS])
    return _unpivot_row(counts, NOT_NULL_COLUMNS, "ColumnName", "NullCount")


def check_foreign_keys(parts: LoadParts, star: Star) -> DataFrame:
    """Candidate fact lines whose keys have no dimension member.

    Candidates are reduced to one row per distinct key (with a line count)
    before each anti-join, so only distinct keys are shuffled.
    """
    p = parts.prepared
    complete = reduce(lambda a, b: a & b,
                      [F.col(c).isNotNull() for c in
                       ["CustomerId", "ProductCardId", "ShippingMode", *S.GEO_COLUMNS,
                        "OrderDateKey", "ShipDateKey"]])
    cand = p.where(complete)

    def missing(keys: list[str], dim: DataFrame, dim_keys: list[str], label: str) -> DataFrame:
        per_key = cand.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lines"))
        dim_side = dim.select(*[F.col(d).alias(k) for d, k in zip(dim_keys, keys)]).distinct()
        return (per_key.join(dim_side, keys, "left_anti")
                       .agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("Violations"))
                       .select(F.lit(label).alias("Relationship"), "Violations"))

    def without_member(text: list[str], lookup: DataFrame, dim: DataFrame, key: str, label: str) -> DataFrame:
        """Lines whose text has no surrogate key, or one that the dimension lacks."""
        per_text = cand.groupBy(*text).agg(F.count(F.lit(1)).alias("_lines"))
        return (per_text.join(lookup.select(*text, key), text, "left").join(dim.select(key), key, "left_anti")
                        .agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("Violations"))
                        .select(F.lit(label).alias("Relationship"), "Violations"))

    dates = star.dim_date.select("DateKey")
    parts_out = [
        missing(["OrderDateKey"], dates, ["DateKey"], "order_date"),
        missing(["ShipDateKey"], dates, ["DateKey"], "ship_date"),
        missing(["CustomerId"], star.dim_customer, ["CustomerId"], "customer"),
        missing(["ProductCardId"], star.dim_product, ["ProductCardId"], "product"),
        without_member(S.GEO_COLUMNS, parts.region_lookup, star.dim_region, "RegionKey", "region"),
        without_member(["ShippingMode"], parts.mode_lookup, star.dim_shipping, "ShippingModeKey", "shipping_mode"),
    ]
    return reduce(DataFrame.unionByName, parts_out)


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ("extract_file",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def check_domains(order_lines: DataFrame) -> DataFrame:
    """Text values longer than their declared width, per text column."""
    cols = text_columns(order_lines)
    width = {c: S.TEXT_WIDTHS.get(c, S.DEFAULT_TEXT_WIDTH) for c in cols}
    stats = order_lines.agg(
        *[F.count_if(F.length(c) > width[c]).alias(f"{c}__too_long") for c in cols],
        *[F.max(F.length(c)).alias(f"{c}__max") for c in cols])
    rows = [F.struct(F.lit(c).alias("ColumnName"), F.lit(width[c]).alias("Width"),
                     F.col(f"{c}__too_long").cast("long").alias("TooLong"),
                     F.col(f"{c}__max").cast("int").alias("MaxLength")) for c in cols]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def date_range(order_lines: DataFrame) -> DataFrame:
    """Earliest and latest parsed order and ship dates; unparseable order dates."""
    od = parse_us_datetime("OrderDate").cast("date")
    sd = parse_us_datetime("ShippingDate").cast("date")
    return order_lines.agg(
        F.min(od).alias("MinOrderDate"), F.max(od).alias("MaxOrderDate"),
        F.min(sd).alias("MinShipDate"), F.max(sd).alias("MaxShipDate"),
        F.count_if(od.isNull()).alias("UnparseableOrderDates"))


def date_keys(order_lines: DataFrame) -> DataFrame:
    """Order and ship date keys of every distinct (OrderItemId, extracted_at)."""
    lines = (order_lines.select("OrderItemId", "extracted_at", "OrderDate", "ShippingDate")
                        .dropDuplicates(["OrderItemId", "extracted_at"]))
    return with_date_keys(lines).select("OrderItemId", "extracted_at", "OrderDateKey", "ShipDateKey")


def duplicate_lines(order_lines: DataFrame) -> DataFrame:
    """Staging rows delivered more than once, identical in every column."""
    return (order_lines.select("OrderItemId", "extracted_at", "extract_file", row_digest(order_lines.columns).alias("_row"))
                       .groupBy("OrderItemId", "extracted_at", "extract_file", "_row")
                       .agg(F.count(F.lit(1)).alias("Copies"))
                       .where(F.col("Copies") >= 2)
                       .select("OrderItemId", "extracted_at", "extract_file", "Copies"))


def conflicting_versions(order_lines: DataFrame) -> DataFrame:
    """Lines re-sent in later extracts: first against latest version."""
    versions = (order_lines.select("OrderItemId", "extracted_at", "OrderStatus", "DeliveryStatus")
                           .dropDuplicates(["OrderItemId", "extracted_at"]))
    return (versions.groupBy("OrderItemId")
                    .agg(F.count(F.lit(1)).alias("Versions"),
                         F.min("extracted_at").alias("FirstExtract"),
                         F.max("extracted_at").alias("LatestExtract"),
                         F.min_by("OrderStatus", "extracted_at").alias("FirstStatus"),
                         F.max_by("OrderStatus", "extracted_at").alias("LatestStatus"),
                         F.min_by("DeliveryStatus", "extracted_at").alias("FirstDelivery"),
                         F.max_by("DeliveryStatus", "extracted_at").alias("LatestDelivery"))
                    .where(F.col("Versions") >= 2))


def logistics_orphans(order_lines: DataFrame, fact: DataFrame, logistics: DataFrame,
                      partners: DataFrame) -> DataFrame:
    """Cost records naming unknown lines or suppliers, and lines with no record."""
    known_lines = order_lines.select("OrderItemId").distinct()
    per_line = logistics.groupBy("OrderItemId").agg(F.count(F.lit(1)).alias("_rows"))
    orphan = (per_line.join(known_lines, "OrderItemId", "left_anti")
                      .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("Rows"),
                           F.count(F.lit(1)).alias("Ids"))
                      .select(F.lit("orphan_record").alias("Kind"), "Rows", "Ids"))
    without = (fact.select("OrderItemId").join(per_line.select("OrderItemId"), "OrderItemId", "left_anti")
                   .agg(F.count(F.lit(1)).alias("Rows"))
                   .select(F.lit("line_without_record").alias("Kind"), "Rows", F.col("Rows").alias("Ids")))
    per_supplier = (logistics.where(F.col("SupplierId").isNotNull())
                             .groupBy("SupplierId").agg(F.count(F.lit(1)).alias("_rows")))
    unknown = (per_supplier.join(partners.select("SupplierId"), "SupplierId", "left_anti")
                           .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("Rows"),
                                F.count(F.lit(1)).alias("Ids"))
                           .select(F.lit("unknown_supplier").alias("Kind"), "Rows", "Ids"))
    return orphan.unionByName(without).unionByName(unknown)


def row_counts(order_lines: DataFrame, star: Star) -> DataFrame:
    """Staging against the star in one row: raw rows, distinct lines, loaded, rejected."""
    staging = order_lines.agg(F.count(F.lit(1)).alias("StagingRows"),
                              F.countDistinct("OrderItemId").alias("DistinctLines"))
    counts = [(star.fact, "FactRows"), (star.rejects, "RejectedRows"),
              (star.dim_customer, "Customers"), (star.dim_product, "Products"),
              (star.dim_region, "Regions"), (star.dim_shipping, "Modes")]
    out = staging
    for df, name in counts:
        out = attach_totals(out, df.agg(F.count(F.lit(1)).alias(name)))
    return out


def reject_lines(star: Star) -> DataFrame:
    """Latest line versions kept out of the fact, with the first failing rule."""
    return star.rejects.select("OrderItemId", "extracted_at", "extract_file", "Reason")


def canonical_spelling(parts: LoadParts) -> DataFrame:
    """Per text column, each class of spellings and the spelling it loads as."""
    return (parts.mapping.select("ColumnName", "Canonical", "Variants",
                                 F.col("ClassLines").alias("LineCount"))
                         .distinct())


def _blank(c: str) -> Column:
    return F.length(F.btrim(F.col(c), F.lit(" \t\r"))) == 0


def null_profile(order_lines: DataFrame) -> DataFrame:
    """NULLs of every staging column over raw rows and over latest versions.

    Two single-row aggregations (one over all rows, one over the latest
    version of each line, which shuffles its NULL flags as the bits of a
    number) are unpivoted to
    one row per column and joined on the column name.
    """
    cols = order_lines.columns
    texts = set(text_columns(order_lines, exclude=()))
    raw = order_lines.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__null") for c in cols],
        *[F.count_if(_blank(c)).alias(f"{c}__empty") for c in cols if c in texts])
    raw_rows = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("ColumnName"), F.col("__rows").alias("Rows"),
                 F.col(f"{c}__null").alias("NullRows"),
                 (F.col(f"{c}__empty") if c in texts else F.lit(0)).cast("long").alias("EmptyText"))
        for c in cols])).alias("r")).select("r.*")
    flags = order_lines.select("OrderItemId", "extracted_at", null_flags(cols).alias("_nulls"))
    latest = latest_line_versions(flags).agg(
        *[F.count_if(F.col("_nulls").bitwiseAND(F.lit(1 << i)) != 0).alias(c) for i, c in enumerate(cols)])
    latest_rows = latest.unpivot([], cols, "ColumnName", "NullLines")
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    # One row per staging column on each side.
    return (raw_rows.join(F.broadcast(latest_rows), "ColumnName")
                    .select("ColumnName", "Rows", "NullRows", "NullLines", "EmptyText")
                    .orderBy(order[F.col("ColumnName")]))
