"""Build the reporting mart by joining tax returns to the current taxpayer and geography dimensions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.operators.conform import parse_timestamps
from levyline.operators.skew import bucketed_lookup_join, latest, lookup_join
from levyline.runs import Run
from levyline.schema import ATTRIBUTES, AUDIT_COLUMNS, MEASURES, VALIDITY_COLUMNS

# Columns compared for change detection, grouped by the flag they set.
_COMPARED_COLUMNS = {
    "return_changed": ("filing_date", *MEASURES),
    "taxpayer_changed": ("nric", *ATTRIBUTES),
    "region_changed": ("region",),
}
CHANGE_FLAGS = tuple(_COMPARED_COLUMNS)

# Aliases for dimension columns whose names would collide with fact columns or with each other.
TAXPAYER_RENAMES = {
    name: f"{name}_taxpayer" for name in (*AUDIT_COLUMNS, *VALIDITY_COLUMNS)
} | {"version": "taxpayer_version"}
GEO_RENAMES = {name: f"{name}_geo" for name in ("postal_code", *AUDIT_COLUMNS)}


def filter_current(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return history.filter("is_current")


def get_current_taxpayers(taxpayers: DataFrame) -> DataFrame:
    """Return one current row per taxpayer, taking the highest version if a corrupt history flags several."""
    return latest(filter_current(taxpayers), ["taxpayer_id"], "version")


def build_mart(
    facts: DataFrame, taxpayers: DataFrame, geo: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Join facts to the current taxpayer and its geography without dropping or duplicating rows.

    With ``buckets``, the mart is sharded by ``taxpayer_id`` for that many buckets unless it is small.
    """
    geo_dim = parse_timestamps(geo).withColumnsRenamed(GEO_RENAMES)
    taxpayers_with_geo = lookup_join(
        filter_current(taxpayers),
        geo_dim,
        ["geo_id"],
        spread=["taxpayer_id", "version"],
    )
    fact_key = (
        ["return_key", "version"] if "version" in facts.columns else ["return_id"]
    )
    if buckets:
        current_versions = taxpayers_with_geo.withColumnsRenamed(TAXPAYER_RENAMES)
        return bucketed_lookup_join(
            facts,
            current_versions,
            ["taxpayer_id"],
            fact_key,
            buckets,
            TAXPAYER_RENAMES["version"],
        )
    taxpayer_dim = get_current_taxpayers(taxpayers_with_geo).withColumnsRenamed(
        TAXPAYER_RENAMES
    )
    return lookup_join(facts, taxpayer_dim, ["taxpayer_id"], spread=fact_key)


def build_current_mart(
    fact_history: DataFrame,
    taxpayers: DataFrame,
    geo: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Build the mart from current fact versions, so an amended return is counted once."""
    return build_mart(filter_current(fact_history), taxpayers, geo, buckets)


def keyed_mart(
    fact_history: DataFrame,
    taxpayers: DataFrame,
    geo: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Build the mart like ``build_current_mart``, with exactly one row per ``return_key`` so it can be upserted."""
    return build_mart(
        latest(filter_current(fact_history), ["return_key"], "version"),
        taxpayers,
        geo,
        buckets,
    )


def detect_mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserted and updated rows of a new keyed mart, with flags for the cause of each change."""
    structs_by_flag = {
        flag: f"struct({', '.join(columns)})"
        for flag, columns in _COMPARED_COLUMNS.items()
    }
    old_fields_sql = ", ".join(
        f"{struct_sql} AS {flag}" for flag, struct_sql in structs_by_flag.items()
    )
    joined = new.join(
        old.selectExpr("return_key", f"struct({old_fields_sql}) AS _old"),
        "return_key",
        "left",
    )
    flagged = joined.selectExpr(
        *new.columns,
        "if(_old IS NULL, 'insert', 'update') AS change",
        *(
            f"NOT ({struct_sql} <=> _old.{flag}) AS {flag}"
            for flag, struct_sql in structs_by_flag.items()
        ),
    )
    return flagged.filter(" OR ".join(CHANGE_FLAGS))


def revise_regions(
    geo: DataFrame, revisions: DataFrame, as_of: date, run: Run
) -> DataFrame:
    """Apply the sector revisions effective on ``as_of``, keeping the previous value in ``old_region``."""
    effective_revisions = latest(
        revisions.filter(f"valid_from <= DATE'{as_of}'"),
        ["sector"],
        "valid_from",
        "revision_id",
    )
    stored = parse_timestamps(geo).selectExpr(
        "*", "region AS old_region", "left(postal_code, 2) AS sector"
    )
    revised = lookup_join(
        stored,
        effective_revisions.selectExpr("sector", "region AS _revised"),
        ["sector"],
        ["geo_id"],
    )
    region_changed = F.expr("_revised != old_region")
    return revised.withColumns(
        {
            "region": F.coalesce("_revised", "old_region"),
            "updated_at": F.when(region_changed, run.timestamp).otherwise(
                F.col("updated_at")
            ),
        }
    ).selectExpr(*geo.columns, "old_region")
