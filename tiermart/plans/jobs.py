"""Warehouse load jobs: bronze, silver and gold loads, the gated refresh,
the load audit, customer upserts and warehouse profiles.

Every table load is a full replacement written as a new version (see
:class:`~tiermart.sources.warehouse.Warehouse`), so a failed or interrupted
run never leaves a half-written table visible and a rerun from the start
publishes exactly the rows of one uninterrupted run. Each bronze and silver
load appends one row to the audit log before the job moves on or fails.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.operators import stamp_load_time
from tiermart.operators.keys import materialize
from tiermart.plans import gold as gd
from tiermart.plans import quality as qa
from tiermart.plans import silver as sv
from tiermart.plans.gold_views import GOLD_VIEWS
from tiermart.plans.quarantine import SET_ASIDE, split_order_lines
from tiermart.sources import FEED_NAMES, BRONZE_SCHEMAS, Warehouse, read_inferred_csv, read_typed_csv
from tiermart.sources.warehouse import LAYERS, PART, new_run_id

AUDIT_LOG = "load_audit"
AUDIT_SCHEMA = (
    "run_id string, layer string, table_name string, status string, seconds double, "
    "rows_written bigint, error string"
)
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


@dataclass
class Run:
    """One refresh: its id, run date, load time and the warehouse it writes."""

    warehouse: Warehouse
    as_of: dt.date
    run_id: str = field(default_factory=new_run_id)
    load_time: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    # Table loads of one layer run as concurrent Spark jobs, up to this many.
    parallel_loads: int = 6
    _audit_lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark


def _audited(run: Run, layer: str, name: str, load: Callable[[], int]) -> int:
    """Run one table load, append its audit row, and re-raise a failure after recording it."""
    start = time.perf_counter()
    try:
        rows = load()
    except Exception as exc:
        _append_audit(run, layer, name, "failed", time.perf_counter() - start, None, f"{type(exc).__name__}: {exc}")
        raise
    _append_audit(run, layer, name, "success", time.perf_counter() - start, rows, None)
    return rows


def _append_audit(run: Run, layer, name, status, seconds, rows, error) -> None:
    row = [(run.run_id, layer, name, status, float(max(seconds, 0.0)), rows, error)]
    # Appends into one folder must not overlap, so concurrent loads take turns.
    with run._audit_lock:
        run.warehouse.append(run.spark.createDataFrame(row, AUDIT_SCHEMA).coalesce(1), AUDIT_LOG)


def _load_all(run: Run, layer: str, tables: Mapping[str, DataFrame], write: Callable[[str, DataFrame], int]) -> list[tuple[str, int]]:
    """Write every table of a layer; see :func:`_run_all`."""
    return _run_all(run, layer, {name: lambda n=name, df=df: write(n, df) for name, df in tables.items()})


def _run_all(run: Run, layer: str, loads: Mapping[str, Callable[[], int]]) -> list[tuple[str, int]]:
    """Load every table of a layer, as concurrent Spark jobs, each audited.

    Every load runs to its end (success or failure) before the first
    failure, in table order, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(run.parallel_loads, len(loads)))) as pool:
        futures = {name: pool.submit(_audited, run, layer, name, load) for name, load in loads.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return [(name, f.result()) for name, f in futures.items()]


def _counts(spark: SparkSession, rows: list[tuple[str, int]], count_name: str) -> DataFrame:
    return spark.createDataFrame(rows, f"table_name string, {count_name} bigint")


# ---- bronze ---------------------------------------------------------------


def load_bronze_frames(run: Run, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Store each feed DataFrame as the bronze table of the same name.

    Returns ``(table_name, rows_loaded)``. A field that fails to parse
    surfaces during the write, fails that table's load and the job.
    """
    out = _load_all(run, "bronze", frames, lambda name, df: run.warehouse.replace_table(df, "bronze", name, run.run_id))
    return _counts(run.spark, out, "rows_loaded")


def csv_feed_path(feed_root: str, name: str) -> str:
    return f"{feed_root.rstrip('/')}/{name}.csv"


def load_bronze(run: Run, feed_root: str) -> DataFrame:
    """Load the six CSV feeds ``<feed_root>/<name>.csv`` with their declared types."""
    frames = {n: read_typed_csv(run.spark, csv_feed_path(feed_root, n), BRONZE_SCHEMAS[n]) for n in FEED_NAMES}
    return load_bronze_frames(run, frames)


#: Files as the source systems deliver them, below the feed root, and the bronze table that each one feeds.
DELIVERED_FILES = {
    "source_crm/cust_info.csv": "crm_cust_info",
    "source_crm/prd_info.csv": "crm_prd_info",
    "source_crm/sales_details.csv": "crm_sales_details",
    "source_erp/CUST_AZ12.csv": "erp_cust_az12",
    "source_erp/LOC_A101.csv": "erp_loc_a101",
    "source_erp/PX_CAT_G1V2.csv": "erp_px_cat_g1v2",
}


def load_delivered_files(run: Run, feed_root: str, files: Mapping[str, str] = DELIVERED_FILES) -> DataFrame:
    """Load files under the sources' own folders and names, ``files`` saying which table each one feeds.

    Fields bind to the declared columns by position, whatever the header calls them. A missing
    file fails that table's load, and the error names it; the other tables are loaded. Returns
    ``(table_name, source_file, rows_loaded, null_values, text_characters)``, to compare with
    what a source says it sent: NULLs over all columns, and characters over all texts.
    """
    root = feed_root.rstrip("/")

    def load(source_file: str, table: str) -> int:
        if not run.warehouse.exists(f"{root}/{source_file}"):
            raise FileNotFoundError(f"{source_file} for bronze.{table} was not delivered under {root}")
        df = read_typed_csv(run.spark, f"{root}/{source_file}", BRONZE_SCHEMAS[table])
        return run.warehouse.replace_table(df, "bronze", table, run.run_id)

    _run_all(run, "bronze", {table: lambda f=source_file, t=table: load(f, t) for source_file, table in files.items()})
    reports = []
    for source_file, table in files.items():
        stored = run.warehouse.read_table("bronze", table)
        nulls = sum((F.count_if(F.col(c).isNull()) for c in stored.columns), F.lit(0))
        texts = (F.coalesce(F.sum(F.char_length(c)), F.lit(0)) for c, kind in stored.dtypes if kind == "string")
        reports.append(
            stored.agg(F.count(F.lit(1)).alias("rows_loaded"), nulls.alias("null_values"), sum(texts, F.lit(0)).cast("bigint").alias("text_characters"))
            .select(F.lit(table).alias("table_name"), F.lit(source_file).alias("source_file"), "rows_loaded", "null_values", "text_characters")
        )
    return reduce(DataFrame.unionByName, reports)


def load_bronze_inferred(run: Run, feed_root: str) -> DataFrame:
    """Load the six CSV feeds taking names from headers and inferring types.

    Returns ``(table_name, rows_loaded, schema)``; the inferred types are
    whatever the data suggests, so downstream models cast where they need to.
    """
    frames = {n: read_inferred_csv(run.spark, csv_feed_path(feed_root, n)) for n in FEED_NAMES}
    loaded = load_bronze_frames(run, frames)
    schemas = run.spark.createDataFrame(
        [(n, df.schema.simpleString()) for n, df in frames.items()], "table_name string, schema string"
    )
    return loaded.join(schemas, "table_name")


# ---- silver ---------------------------------------------------------------


def bronze_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {n: warehouse.read_table("bronze", n) for n in FEED_NAMES}


def silver_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {n: warehouse.read_table("silver", n).drop("dwh_create_date") for n in FEED_NAMES}


def load_silver(run: Run) -> DataFrame:
    """Rebuild all six silver tables from bronze, stamping every row with the run's load time.

    Returns ``(table_name, rows_written)``.
    """
    silver = sv.build_silver(bronze_tables(run.warehouse), run.as_of)
    stamped = {name: stamp_load_time(df, run.load_time) for name, df in silver.items()}

    def write(name: str, df: DataFrame) -> int:
        if name == "crm_cust_info":  # in parts, so that later extracts can be merged in
            return run.warehouse.replace_parts(in_key_parts(df, "cst_id"), "silver", name, run.run_id)
        return run.warehouse.replace_table(df, "silver", name, run.run_id)

    return _counts(run.spark, _load_all(run, "silver", stamped, write), "rows_written")


# ---- gold -----------------------------------------------------------------


def load_gold(run: Run, materialize: bool = True, set_aside_faulty: bool = False) -> DataFrame:
    """Build dim_customers, dim_products and fact_sales and publish all three at once.

    Stored mode resolves the fact's keys against the stored dimension rows.
    Readers see the previous star schema until the new one is complete, so a
    load that stops half-way changes nothing. View mode names the stored tables in
    Spark's catalog and creates SQL views over them, which follow every later silver
    load of a warehouse with ``named=True``. Returns ``(table_name, row_count)``.

    With ``set_aside_faulty`` (stored mode only) faulty order lines are left out of the fact and
    published beside it, with their reasons; see :mod:`tiermart.plans.quarantine`.
    """
    wh, set_id, counts = run.warehouse, new_run_id(), []
    if set_aside_faulty and not materialize:
        raise ValueError("order lines can only be set aside when gold is stored")
    if not materialize:
        wh.register_catalog()
        for name, query in GOLD_VIEWS.items():
            wh.publish_view(query, "gold", name)
        return _counts(run.spark, [(name, wh.read_table("gold", name).count()) for name in GOLD_TABLES], "row_count")
    s = silver_tables(wh)

    def build(name: str, df: DataFrame) -> DataFrame:
        table, rows = wh.stage_table(df, "gold", name, set_id)
        counts.append((name, rows))
        return table

    customers = build("dim_customers", gd.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))
    products = build("dim_products", gd.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]))
    lines = s["crm_sales_details"]
    if set_aside_faulty:
        lines, faulty = split_order_lines(lines, s["crm_cust_info"], s["crm_prd_info"])
        build(SET_ASIDE, faulty)
    build("fact_sales", gd.fact_sales(lines, products, customers))
    wh.publish_set("gold", [name for name, _ in counts], set_id)
    return _counts(run.spark, counts, "row_count")


def gold_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return warehouse.read_set("gold", GOLD_TABLES)


# ---- refresh --------------------------------------------------------------


def _report_rows(layer: str, report: DataFrame) -> list[tuple[str, str, int]]:
    return [(layer, r["check_name"], int(r["violations"])) for r in report.collect()]


def refresh(run: Run, feed_root: str, materialize_gold: bool = True, set_aside_faulty: bool = False) -> DataFrame:
    """Daily refresh: bronze, silver, silver gate, gold, gold gate.

    A failing step stops every later step and fails the run; a failing gate
    raises :class:`~tiermart.plans.quality.QualityGateError` naming every
    failed check. Gold is not touched when the silver gate fails, so the
    previously stored gold stays readable. With ``set_aside_faulty`` faulty order lines
    do not stop it: they are set aside, and the gates judge the others. Returns the gate reports as
    ``(layer, check_name, violations)``.
    """
    load_bronze(run, feed_root)
    load_silver(run)
    s = silver_tables(run.warehouse)
    if set_aside_faulty:
        s["crm_sales_details"], _ = split_order_lines(s["crm_sales_details"], s["crm_cust_info"], s["crm_prd_info"])
    report = _report_rows("silver", qa.silver_quality_report(s, run.as_of))
    _raise_on_failures("silver", report)
    load_gold(run, materialize_gold, set_aside_faulty)
    g = gold_tables(run.warehouse)
    report += _report_rows("gold", qa.gold_quality_report(g["fact_sales"], g["dim_products"], g["dim_customers"]))
    _raise_on_failures("gold", report)
    return run.spark.createDataFrame(report, "layer string, check_name string, violations bigint")


def _raise_on_failures(layer: str, report: list[tuple[str, str, int]]) -> None:
    failures = {name: n for lay, name, n in report if lay == layer and n > 0}
    if failures:
        raise qa.QualityGateError(layer, failures)


def load_audit(run: Run) -> DataFrame:
    """The audit rows appended by ``run``."""
    log = run.warehouse.read_log(AUDIT_LOG)
    if log is None:
        return run.spark.createDataFrame([], AUDIT_SCHEMA)
    return log.where(F.col("run_id") == run.run_id)


# ---- merging --------------------------------------------------------------

#: Parts of a table that extracts are merged into. A merge rewrites those that hold a changed key.
KEY_PARTS = 64


def in_key_parts(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out by its key, with the part of each row."""
    return df.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(KEY_PARTS)).cast("int")).repartition(PART)


def merge_rows(warehouse: Warehouse, rows: DataFrame, layer: str, name: str, key: str) -> int:
    """Put ``rows`` into a stored table in place of all rows that have one of their keys.

    Only the parts of the table that hold these keys are read and written. A table that was not stored in
    parts is rewritten in parts once. Returns the rows written; without ``rows`` nothing is.
    """
    changed = in_key_parts(rows, key)
    touched = [str(r[PART]) for r in changed.select(PART).distinct().collect()]
    if not touched:
        return 0
    known = warehouse.current_parts(layer, name)
    whole = "" in known
    if not whole and not set(touched) & set(known):
        return warehouse.update_parts(changed, layer, name, new_run_id())
    stored = warehouse.read_table(layer, name, None if whole else touched)
    merged = stored.join(rows.select(key), key, "left_anti").select(*rows.columns).unionByName(rows)
    write = warehouse.replace_parts if whole else warehouse.update_parts
    return write(in_key_parts(merged, key), layer, name, new_run_id())


def newer_customers(warehouse: Warehouse, increment: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Cleaned customers of a raw extract that replace or join those stored in silver.

    A record replaces the stored one only with a later create date, or with a date where that has none.
    """
    incoming = stamp_load_time(sv.clean_customers(increment), load_time)
    known = warehouse.read_table("silver", "crm_cust_info").select("cst_id", F.col("cst_create_date").alias("_stored"), F.lit(True).alias("_known"))
    later = (F.col("cst_create_date") > F.col("_stored")) | (F.col("_stored").isNull() & F.col("cst_create_date").isNotNull())
    newer = incoming.join(known, "cst_id", "left").where(F.col("_known").isNull() | later)
    return materialize(newer.select(*incoming.columns))


def upsert_customers(run: Run, increment: DataFrame) -> DataFrame:
    """Merge a raw customer extract into stored silver customers, so that each id keeps its latest record.

    Merging the same extract again changes nothing. Returns the merged table.
    """
    wh = run.warehouse
    newer = newer_customers(wh, increment, run.load_time)
    _audited(run, "silver", "crm_cust_info", lambda: merge_rows(wh, newer, "silver", "crm_cust_info", "cst_id"))
    return wh.read_table("silver", "crm_cust_info").drop("dwh_create_date")


# ---- profiles -------------------------------------------------------------


def _objects(warehouse: Warehouse) -> list[tuple[str, str, str]]:
    return [o for o in warehouse.objects() if o[0] in LAYERS]


def profile_tables(warehouse: Warehouse) -> DataFrame:
    """Every warehouse table and view with its layer, kind and row count."""
    parts = [
        warehouse.read_table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "row_count"
        )
        for layer, name, kind in _objects(warehouse)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(warehouse: Warehouse, table_name: str | None = None) -> DataFrame:
    """Every column of every warehouse object (or of the objects named
    ``table_name``): position, Spark SQL type and NULL count.

    One aggregation pass per table computes all of its NULL counts.
    """
    parts = []
    for layer, name, _kind in _objects(warehouse):
        if table_name is not None and name != table_name:
            continue
        df = warehouse.read_table(layer, name)
        fields = df.schema.fields
        counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
        meta = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"c{i}").cast("bigint").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(
            counts.select(F.explode(meta).alias("m")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "m.*"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
