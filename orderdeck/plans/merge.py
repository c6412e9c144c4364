"""Upserting order-line versions into a stored fact table.

The store is log-structured. Each run appends all line versions of the
extracts it applies (already parsed and classified), and the spellings,
regions and shipping modes they introduce, numbered after the largest existing
key, so existing keys never change. The fact table is the newest version of
every line in the log that loads, resolved with the member keys.
:meth:`FactStore.compact` keeps it as a stored table by order year, of which
it writes only the years that new runs touch.

Appending never rewrites earlier data, so a run costs time in proportion to
the extracts it applies. All that a run writes is in partitions of its own,
and counts only once a single marker file names the run and its extracts. A
run that stops earlier leaves nothing that is ever read. The marker also names
the extracts that the run applied anew, because their rows had changed; what
earlier runs wrote of those no longer counts.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.functions.rows import row_digest
from orderdeck.functions.text import fold_spelling
from orderdeck.operators.positions import global_positions
from orderdeck.operators.totals import attach_totals
from orderdeck.operators.versions import latest_line_versions, latest_per_key
from orderdeck.plans.lines import reject_reason, with_date_keys
from orderdeck.plans.star import fact_rows
from orderdeck.sources.storage import folder_names, path_exists, persist_table, put_file
from orderdeck.sources.tables import FILE_COLUMNS, table_files

_FOLD = [f"{c}__fold" for c in S.GEO_COLUMNS]
_KEY_COLUMNS = S.GEO_COLUMNS + ["ShippingMode"]
# What the fact and the rejects need of a line; names, addresses and the like stay in staging.
_LINE_COLUMNS = [
    "OrderItemId", "OrderId", "extracted_at", "extract_file", "Reason", "OrderDateKey", "ShipDateKey",
    "CustomerId", "ProductCardId", *_KEY_COLUMNS, "OrderStatus", "Type", "DaysForShippingReal",
    "DaysForShipmentScheduled", "LateDeliveryRisk", "DeliveryStatus", "Sales", "OrderItemTotal",
    "OrderProfitPerOrder", "OrderItemProfitRatio", "OrderItemDiscount", "OrderItemDiscountRate",
    "OrderItemQuantity", "OrderItemProductPrice", "SalesPerCustomer"]
_KEPT = ["extracted_at", "extract_file", "Reason"]  # what the stored table has of a line besides its fact columns
_MARKER = "run string, number long, extracts array<string>, digests array<string>, replaces array<struct<run string, extract string>>"

_FILES = ("file_path string, file_size long, file_modification_time timestamp, extracted_at timestamp, "
          "lines long, mix long, total decimal(38,0)")


def _extract_name() -> Column:
    """The name in the store of the extract that a row belongs to."""
    return F.coalesce(F.unix_micros(F.col("extracted_at").cast("timestamp_ltz")).cast("string"), F.lit("none"))


class FactStore:
    """A fact table kept current by upserts of order-line versions."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._markers: dict[str, Row] = {}  # marker files never change, so each is read once

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}"

    # -- finished runs -------------------------------------------------------
    def _finished(self) -> list:
        """A row per finished run: its name, the extracts it applied with their digests, and what it replaces."""
        path = self._path("applied")
        new = [n for n in folder_names(self.spark, path) if n.endswith(".json") and n[0] != "." and n[:-5] not in self._markers]
        if new:
            self._markers |= {run.run: run for run in self.spark.read.schema(_MARKER).json([f"{path}/{n}" for n in new])
                              .withColumn("number", F.coalesce("number", F.lit(0))).collect()}
        return list(self._markers.values())

    def applied(self) -> dict[str, str | None]:
        """The extracts applied so far, each with the digest of its rows if that was given."""
        runs = self._finished()
        replaced = _replaced(runs)
        return {extract: digest for run in runs for extract, digest in zip(run.extracts, run.digests or [None] * len(run.extracts))
                if extract not in replaced.get(run.run, ())}

    def _finish(self, run: str, extracts: list[str], digests: list[str] | None) -> None:
        """Make a run count, by putting its marker file in place."""
        runs = self._finished()
        replaced = _replaced(runs)
        replaces = [{"run": old.run, "extract": extract} for old in runs
                    for extract in sorted(set(old.extracts) & set(extracts) - replaced.get(old.run, set()))]
        put_file(self.spark, self._path(f"applied/{run}.json"),
                 json.dumps({"run": run, "number": 1 + max((old.number for old in runs), default=0), "extracts": extracts, "digests": digests, "replaces": replaces}))

    def _append(self, df: DataFrame, name: str, run: str) -> None:
        df.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(self._path(name))

    def _any_rows(self, name: str) -> bool:
        """Whether any run, finished or not, has written rows to log ``name``."""
        return any(n.startswith("run=") for n in folder_names(self.spark, self._path(name)))

    def _log(self, name: str, schema: str, also: str | None = None) -> DataFrame:
        """Rows of log ``name`` from finished runs, and from the run ``also``."""
        path = self._path(name)
        if not self._any_rows(name):
            return self.spark.createDataFrame([], schema + ", run string")
        runs = [run.run for run in self._finished()] + ([also] if also else [])
        return self.spark.read.parquet(path).where(F.col("run").isin(runs))

    # -- files that were read ------------------------------------------------
    def known_files(self) -> DataFrame:
        """Per file read so far and extract in it: number and digests of its rows."""
        return self._log("files", _FILES)

    def add_files(self, parts: DataFrame) -> None:
        """Keep what is known of further files."""
        run = f"files-{uuid.uuid4().hex}"
        self._append(parts, "files", run)
        self._finish(run, [], [])

    # -- applying extracts ---------------------------------------------------
    def apply(self, versions: DataFrame, extracts: list[str], digests: list[str] | None = None) -> None:
        """Upsert the order-line ``versions`` of ``extracts``, unless all were applied before.

        With ``digests`` (one per extract), an extract applied with another
        digest is applied anew, in place of what it held then.
        """
        done = self.applied()
        if all(e in done and (digests is None or done[e] == digests[i]) for i, e in enumerate(extracts)):
            return
        run = f"run-{uuid.uuid4().hex}"
        # Older versions stay in the log: they count again if a newer one is taken back.
        single = latest_per_key(versions, ["OrderItemId", "extracted_at"], "extracted_at")
        prepared = with_date_keys(single).withColumn("Reason", reject_reason())
        self._append(prepared.select(*_LINE_COLUMNS), "versions", run)
        written = self._path(f"versions/run={run}")
        if not path_exists(self.spark, written):  # no rows
            return self._finish(run, extracts, digests)
        added = self.spark.read.parquet(written)

        known = self._log("spellings", "ColumnName string, Spelling string, Fold string")
        seen = (added.select(*_KEY_COLUMNS)
                     .unpivot([], _KEY_COLUMNS, "ColumnName", "Spelling")
                     .where(F.col("Spelling").isNotNull()).distinct())
        self._append(seen.join(known.select("ColumnName", "Spelling"), ["ColumnName", "Spelling"], "left_anti")
                         .withColumn("Fold", fold_spelling("Spelling")), "spellings", run)
        spellings = self._log("spellings", "ColumnName string, Spelling string, Fold string", also=run)

        valid = added.where(F.col("Reason").isNull())
        regions = self._log("regions", ", ".join(f"{f} string" for f in _FOLD) + ", RegionKey int")
        new = _folded_tuples(valid, spellings).select(*_FOLD).distinct().join(regions.select(*_FOLD), _FOLD, "left_anti")
        self._append(_number_after(new, regions, "RegionKey", _FOLD), "regions", run)

        modes = self._log("modes", "Fold string, ShippingModeKey int")
        of_modes = spellings.where(F.col("ColumnName") == "ShippingMode").select(F.col("Spelling").alias("ShippingMode"), "Fold")
        new = valid.select("ShippingMode").distinct().join(of_modes, "ShippingMode").select("Fold").distinct().join(modes.select("Fold"), "Fold", "left_anti")
        self._append(_number_after(new, modes, "ShippingModeKey", ["Fold"]), "modes", run)
        self._finish(run, extracts, digests)

    # -- reading -------------------------------------------------------------
    def _versions(self) -> DataFrame:
        """All applied versions that count, each with its ``run``."""
        versions = self._log("versions", "OrderItemId long, extracted_at timestamp")
        for run, extracts in _replaced(self._finished()).items():
            versions = versions.where((F.col("run") != run) | ~_extract_name().isin(sorted(extracts)))
        return versions

    def fact(self) -> DataFrame:
        """Fact rows of the newest version of every applied line, resolved from all versions."""
        if not self._any_rows("versions"):
            return self.spark.createDataFrame([], "OrderItemId long")
        return fact_rows(self._with_member_keys(latest_line_versions(self._versions()).where(F.col("Reason").isNull())))

    def _with_member_keys(self, lines: DataFrame) -> DataFrame:
        """``lines`` with the region and shipping mode keys of those that load."""
        spellings = self._log("spellings", "ColumnName string, Spelling string, Fold string")
        regions = self._log("regions", "RegionKey int").select(*_FOLD, "RegionKey")
        modes = self._log("modes", "ShippingModeKey int").select("Fold", "ShippingModeKey")
        region_lookup = _folded_tuples(lines.where(F.col("Reason").isNull()), spellings).join(regions, _FOLD).select(
            *S.GEO_COLUMNS, "RegionKey")
        mode_lookup = (spellings.where(F.col("ColumnName") == "ShippingMode").join(modes, "Fold")
                                .select(F.col("Spelling").alias("ShippingMode"), "ShippingModeKey"))
        # Stored, so that Spark knows how small they are when it joins the lines.
        region_lookup, mode_lookup = [persist_table(lookup, self._path(f"lookups/{uuid.uuid4().hex}"))
                                      for lookup in (region_lookup, mode_lookup)]
        return lines.join(region_lookup, S.GEO_COLUMNS, "left").join(mode_lookup, "ShippingMode", "left")

    # -- the stored table ----------------------------------------------------
    def _stored(self) -> tuple[int, dict[str, str]]:
        """The last run that the stored table covers, and the folder that holds each of its years."""
        covered = max((int(name[:-5]) for name in folder_names(self.spark, self._path("tables")) if name[0] != "."), default=-1)
        if covered < 0:
            return covered, {}
        return covered, json.loads(self.spark.read.text(self._path(f"tables/{covered}.json"), wholetext=True).first()[0])

    def _lines(self, folders: dict[str, str]) -> DataFrame:
        """The stored lines, loadable or not, of the years in ``folders``."""
        paths = [self._path(f"lines/{folder}/OrderYear={year}") for year, folder in folders.items()]
        return self.spark.read.option("basePath", self._path("lines")).parquet(*paths).drop("written")

    def compact(self) -> DataFrame:
        """Bring the stored table up to date with all finished runs; return its fact rows.

        Only the years in which lines of new runs are or were are read whole
        and written again; of other years no more than the line ids are read.
        What was written before stays, so readers never meet a missing file.
        """
        covered, years = self._stored()
        runs = self._finished()
        new = [run for run in runs if run.number > covered and run.extracts]
        if new and self._any_rows("versions"):
            years = self._renewed(new, years)
            put_file(self.spark, self._path(f"tables/{max(run.number for run in runs)}.json"), json.dumps(years))
        if not years:
            return self.fact()
        return self._lines(years).where(F.col("Reason").isNull()).select(*S.FACT_COLUMNS)

    def rejects(self) -> DataFrame:
        """Newest line versions that do not load, with the first failing rule, as of the last :meth:`compact`."""
        years = self._stored()[1]
        if not years:
            return self.spark.createDataFrame([], "OrderItemId long, extracted_at timestamp, extract_file string, Reason string")
        return self._lines(years).where(F.col("Reason").isNotNull()).select("OrderItemId", *_KEPT)

    def _renewed(self, new: list, years: dict[str, str]) -> dict[str, str]:
        """Write the years that the runs ``new`` touch; return the folders of all years."""
        versions = self._versions()
        fresh = versions.where(F.col("run").isin([run.run for run in new]))
        replaced = _replaced(new)
        touched = fresh.select("OrderItemId")
        if replaced:
            # Versions taken back may have been the newest: look for the next ones among all.
            log = self._log("versions", "OrderItemId long, extracted_at timestamp")
            for run, extracts in replaced.items():
                touched = touched.union(log.where((F.col("run") == run) & _extract_name().isin(sorted(extracts))).select("OrderItemId"))
            fresh = versions.join(touched.distinct(), "OrderItemId", "left_semi")
        fresh = fact_rows(self._with_member_keys(latest_line_versions(fresh)), *_KEPT).withColumn("OrderYear", _order_year())
        rows, stale = fresh, set()
        if years:
            held = self._lines(years)
            stale = {str(r.OrderYear) for r in held.join(touched.distinct(), "OrderItemId", "left_semi").select("OrderYear").distinct().collect()}
            stale |= {str(r.OrderYear) for r in fresh.select("OrderYear").distinct().collect()} & set(years)
        if stale:
            held = self._lines({year: years[year] for year in stale})
            if replaced:
                held = held.join(touched.distinct(), "OrderItemId", "left_anti")
            rows = latest_line_versions(held.unionByName(fresh))
        folder = f"written={uuid.uuid4().hex}"
        rows.hint("rebalance", "OrderYear").write.partitionBy("OrderYear").parquet(self._path(f"lines/{folder}"))
        written = {name.partition("=")[2]: folder for name in folder_names(self.spark, self._path(f"lines/{folder}")) if "=" in name}
        return {year: place for year, place in years.items() if year not in stale} | written


def _order_year() -> Column:
    """The year of a line's order date, 0 if it has none."""
    return F.coalesce((F.col("OrderDateKey") / 10000).cast("int"), F.lit(0))


def _replaced(runs: list) -> dict[str, set[str]]:
    """Per run, its extracts that a later run applied anew."""
    found: dict[str, set[str]] = {}
    for run in runs:
        for old in run.replaces or []:
            found.setdefault(old.run, set()).add(old.extract)
    return found


def _folded_tuples(lines: DataFrame, spellings: DataFrame) -> DataFrame:
    """Distinct geography tuples of ``lines`` with the fold of each part."""
    tuples = lines.select(*S.GEO_COLUMNS).distinct()
    for c in S.GEO_COLUMNS:
        lk = (spellings.where(F.col("ColumnName") == c)
                       .select(F.col("Spelling").alias(c), F.col("Fold").alias(f"{c}__fold")))
        tuples = tuples.join(lk, c, "left")
    return tuples


def _number_after(new: DataFrame, existing: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number ``new`` members after the largest ``key`` in ``existing``."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    numbered = global_positions(new, [F.col(c).asc_nulls_first() for c in order], "_n")
    return (attach_totals(numbered, top)
            .withColumn(key, (F.col("_top") + F.col("_n")).cast("int"))
            .drop("_top", "_n"))


def merge_extracts(order_lines: DataFrame, location: str) -> DataFrame:
    """Apply every extract of ``order_lines`` that the store at ``location`` has not applied as it is now.

    An extract is the set of rows sharing one ``extracted_at``, which is also
    its name in the store: one that arrives after newer ones is still found
    and applied. All waiting extracts go into one upsert, whose result is
    that of applying them one by one in order of time, because the newest
    version of a line always wins. An extract whose rows have changed since
    it was applied, by their number or a digest, waits again. Extracts that
    ``order_lines`` no longer has stay applied. Returns the compacted fact.
    """
    store = FactStore(order_lines.sparkSession, location)
    waiting = _waiting(store, _digests(order_lines, ["extracted_at"]))
    return _apply(store, order_lines, waiting)


def merge_extract_files(spark: SparkSession, path: str, location: str) -> DataFrame:
    """:meth:`merge_extracts` of the order lines stored at ``path``, reading new and changed files only.

    A file counts as changed if its size or time of change has. The store
    keeps the digests of the extracts in each file, so other files are opened
    only if they hold part of an extract that has to be applied.
    """
    store = FactStore(spark, location)
    lines = spark.read.schema(S.ORDER_LINES_SCHEMA).parquet(path)
    files = table_files(spark, path)
    known = store.known_files()
    changed = files.join(known.select(*FILE_COLUMNS).distinct(), FILE_COLUMNS, "left_anti")
    if not changed.isEmpty():
        named = _of_files(lines, files, changed).select("*", *[F.col(f"_metadata.{c}") for c in FILE_COLUMNS])
        found = _digests(named, [*FILE_COLUMNS, "extracted_at"], lines.columns)
        store.add_files(changed.join(found, FILE_COLUMNS, "left"))
        known = store.known_files()
    parts = known.where("lines > 0").join(files, FILE_COLUMNS, "left_semi")
    waiting = _waiting(store, parts)
    if waiting:
        lines = _of_files(lines, files, parts.where(_extract_name().isin([r.name for r in waiting])))
    return _apply(store, lines, waiting)


def _digests(lines: DataFrame, groups: list[str], columns: list[str] | None = None) -> DataFrame:
    """Number and digests of the rows of each group; those of two parts of a group can be added up."""
    return (lines.select(*groups, row_digest(columns or lines.columns).alias("row")).groupBy(groups)
                 .agg(F.count("*").alias("lines"), F.bit_xor("row.h1").alias("mix"),
                      F.sum(F.col("row.h2").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total")))


def _of_files(lines: DataFrame, files: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``lines`` in ``wanted`` files; Spark opens no others."""
    paths = [r.file_path for r in wanted.select("file_path").distinct().collect()]  # a table's scan lists them all anyway
    return lines if len(paths) == files.count() else lines.where(F.col("_metadata.file_path").isin(paths))


def _waiting(store: FactStore, parts: DataFrame) -> list:
    """The extracts in ``parts`` that the store lacks or has with other rows."""
    done = store.applied()
    found = (parts.groupBy("extracted_at").agg(F.concat_ws(" ", F.sum("lines"), F.bit_xor("mix"), F.sum("total")).alias("digest"))
                  .select("extracted_at", _extract_name().alias("name"), "digest").collect())
    return sorted((r for r in found if done.get(r.name) != r.digest), key=lambda r: r.name)


def _apply(store: FactStore, order_lines: DataFrame, waiting: list) -> DataFrame:
    if waiting:
        at = [r.extracted_at for r in waiting if r.extracted_at is not None]
        rows = F.col("extracted_at").isin(at)
        if len(at) < len(waiting):
            rows = rows | F.col("extracted_at").isNull()
        store.apply(order_lines.where(rows), [r.name for r in waiting], [r.digest for r in waiting])
    return store.compact()
