"""Jobs that build, merge and serve the star schema and the mart.

Merge jobs start from the table in ``output_dir`` if a previous call wrote one, and otherwise
fall back to the stored table in ``data_dir``. If neither exists, they start from an empty table.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from levyline.analytics import revenue
from levyline.functions import money, times
from levyline.operators import conform, history, mart, star
from levyline.plans.shared import inputs
from levyline.plans.shared.inputs import DEFAULT_RUN, resolve_output_folder
from levyline.runs import Run
from levyline.schema import ATTRIBUTES, FACT_CONTENT, KEY_TYPE
from levyline.session import run_in_parallel
from levyline.sources import exports
from levyline.sources.scratch import materialize
from levyline.sources.store import Store
from levyline.sources.tables import read_table, read_table_or_empty, table_path
from levyline.warehouse import views
from levyline.warehouse.star_tables import StarTables
from levyline.warehouse.tables import FACTS, GEO, MART, TAXPAYERS

_STORED_TABLE_NAMES = {
    FACTS: "stored_returns",
    TAXPAYERS: "stored_taxpayers",
    GEO: "stored_geo",
}
_BUSINESS_COLUMNS = (
    *FACT_CONTENT,
    "version",
    "taxpayer_version",
    "nric",
    *ATTRIBUTES,
    "geo_id",
    "region",
)
_ROW_KEYS = {
    GEO: "geo_id",
    TAXPAYERS: "taxpayer_id",
    FACTS: "return_key",
    MART: "return_key",
}


def build_dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from valid records: postal codes, stable surrogate keys and regions."""
    return star.build_geography(inputs.read_valid_records(spark, data_dir))


def build_dim_taxpayer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the taxpayer dimension: distinct attribute sets per national ID, with stable surrogate keys."""
    return star.taxpayers(inputs.read_valid_records(spark, data_dir))


def build_fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one numbered fact row per valid record, replacing the national ID with surrogate keys."""
    return star.facts(inputs.read_valid_records(spark, data_dir))


def normalize_audit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the geography dimension's audit time strings as timestamps and format them in local time."""
    return conform.parse_timestamps(read_table(spark, data_dir, "stored_geo")).select(
        "postal_code",
        "created_at",
        "updated_at",
        times.local_text("created_at").alias("created_local"),
        times.local_text("updated_at").alias("updated_local"),
    )


def merge_dim_geo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert postal codes from valid records into the geography dimension and publish it."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    merged = history.merge_geography(
        _read_stored_table(store, data_dir, GEO), build_dim_geo(spark, data_dir), run
    )
    return store.publish(GEO, merged, run.id)


def merge_fact_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Merge valid records into the fact history by filing date and publish it."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    incoming = build_fact_returns(spark, data_dir)
    return store.publish(
        FACTS,
        history.merge_facts(_read_stored_table(store, data_dir, FACTS), incoming, run),
        run.id,
    )


def merge_taxpayer_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Merge taxpayers from valid records into their SCD Type 2 history by load time and publish it."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    incoming = build_dim_taxpayer(spark, data_dir)
    merged = history.merge_taxpayers(
        _read_stored_table(store, data_dir, TAXPAYERS), incoming, run
    )
    return store.publish(TAXPAYERS, merged, run.id)


def append_taxpayer_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append taxpayer versions from all scheduled runs without restating history, and publish the result."""
    runs = read_table(spark, data_dir, "load_runs").withColumn(
        "run_id", times.run_id("run_ts")
    )
    incoming = star.taxpayers(
        inputs.read_valid_records(spark, data_dir), batch=["run_no"]
    ).join(runs, "run_no")
    updated_history = history.append_taxpayers(
        read_table_or_empty(spark, data_dir, "stored_taxpayers"), incoming
    )
    return Store(spark, resolve_output_folder(spark, output_dir)).publish(
        TAXPAYERS, updated_history
    )


def refresh_datamart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully refresh the mart of current returns and return its business columns."""
    published = Store(spark, resolve_output_folder(spark, output_dir)).publish(
        MART, inputs.read_current_mart(spark, data_dir)
    )
    return published.selectExpr(*_BUSINESS_COLUMNS)


def upsert_datamart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Merge valid records into the star schema, incrementally update the mart and return its changes."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    initial = {
        name: read_table_or_empty(spark, data_dir, stored_name)
        for name, stored_name in _STORED_TABLE_NAMES.items()
    }

    def initialize_mart_if_missing() -> None:
        if not store.has(MART):
            existing = StarTables(store.begin("refresh"), initial=initial)
            initial_mart = mart.keyed_mart(
                existing.facts.read(),
                existing.taxpayers.read(),
                existing.geo,
                existing.mart.buckets,
            )
            existing.mart.write(initial_mart, in_lanes=True)
            existing.change.commit()

    batch = inputs.read_valid_records(spark, data_dir).selectExpr(
        "record_id", *star.STAR_FIELDS
    )
    _, valid_records = run_in_parallel(
        spark, initialize_mart_if_missing, lambda: materialize(batch)
    )
    tables = StarTables(store.begin(run.id), initial=initial)
    fact_changes, taxpayer_changes, geo_changes = run_in_parallel(
        spark,
        lambda: tables.merge_facts(star.facts(valid_records), run),
        lambda: tables.recompute_taxpayers(star.taxpayers(valid_records), run),
        lambda: tables.merge_geography(star.build_geography(valid_records), run),
    )
    stale, recomputed = tables.stale_mart(
        fact_changes, taxpayer_changes, geo_changes, mart.keyed_mart
    )
    before = tables.mart.read(stale)
    after = tables.mart.read(tables.mart.replace(stale, recomputed, in_lanes=True))
    mart_changes = tables.change.write(
        "datamart_changes", mart.detect_mart_changes(before, after)
    )
    tables.change.commit()
    return mart_changes.selectExpr(
        "return_key", "change", *mart.CHANGE_FLAGS, "tax_payable", "tax_paid", "region"
    )


def remap_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Apply planning area revisions to the geography dimension and mart, and report the reassigned revenue."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    facts, taxpayers, geo = (
        _read_stored_table(store, data_dir, name) for name in _STORED_TABLE_NAMES
    )
    revised_geo = mart.revise_regions(
        geo, read_table(spark, data_dir, "sector_revisions"), run.local_date, run
    )
    new_geo = revised_geo.drop("old_region")
    transaction = store.begin(run.id)
    _, restated_mart = run_in_parallel(
        spark,
        lambda: transaction.write(GEO, new_geo),
        lambda: transaction.write(
            MART, mart.build_current_mart(facts, taxpayers, new_geo)
        ),
    )
    transaction.commit()
    return revenue.aggregate_by_region_change(revised_geo, restated_mart)


def serving_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the reporting views over the stored tables and return control totals for each view."""
    views.publish_views(
        spark, *(table_path(data_dir, name) for name in _STORED_TABLE_NAMES.values())
    )
    totals = [
        money.compute_control_totals(spark.table(name), key).selectExpr(
            f"'{name}' AS view_name", "*"
        )
        for name, key in views.VIEW_KEYS.items()
    ]
    return reduce(DataFrame.union, totals)


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema and the mart as CSV, then read back and return each record's fields."""
    folder = resolve_output_folder(spark, output_dir)
    tables = {
        name: read_table(spark, data_dir, stored_name)
        for name, stored_name in _STORED_TABLE_NAMES.items()
    }
    tables[MART] = inputs.read_current_mart(spark, data_dir).selectExpr(
        *_BUSINESS_COLUMNS
    )
    transaction = Store(spark, folder).begin("export")
    run_in_parallel(
        spark, *(partial(transaction.write, name, df) for name, df in tables.items())
    )
    transaction.commit()
    exports.export_tables(transaction.store, list(tables), f"{folder}/export")

    def read_exported_table(name: str) -> DataFrame:
        return exports.read_export(
            spark, f"{folder}/export/{name}", tables[name].columns
        ).selectExpr(
            f"'{name}' AS table_name",
            f"CAST({_ROW_KEYS[name]} AS {KEY_TYPE}) AS row_key",
            f"bigint({1 if name == GEO else 'version'}) AS version",
            "array(*) AS cells",
        )

    return reduce(DataFrame.union, map(read_exported_table, tables))


def current_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxpayer versions that are flagged as current."""
    return mart.filter_current(
        read_table(spark, data_dir, "stored_taxpayers")
    ).selectExpr(
        "taxpayer_id", "version", "nric", *ATTRIBUTES, "geo_id", "effective_start"
    )


def _read_stored_table(store: Store, data_dir: str, name: str) -> DataFrame:
    if store.has(name):
        return store.read(name)
    return read_table_or_empty(store.spark, data_dir, _STORED_TABLE_NAMES[name])
