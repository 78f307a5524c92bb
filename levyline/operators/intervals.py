"""Point-in-time joins against versioned history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.operators.skew import latest, lookup_join
from levyline.sources.scratch import materialize_if_expensive

# Bin widths grow by a factor of 16, so a key has at most 16 distinct widths.
_BITS_PER_SCALE = 4


def point_in_time_join(
    df: DataFrame, history: DataFrame, key: str, time_column: str, spread: list[str]
) -> DataFrame:
    """Add an ``in_force`` struct with the key's highest version whose interval contains ``time_column``.

    Joining on the key alone would pair every row of a skewed key with each of its versions, so this uses
    a binned range join. Each interval is assigned to one or two bins whose width is just above its
    length, and each timestamp probes only its own bin at each width that the key uses.
    """
    non_empty = history.filter("effective_start < effective_end")
    duration_sql = "unix_micros(effective_end) - unix_micros(effective_start)"
    intervals = materialize_if_expensive(
        latest(
            non_empty, [key, "effective_start", "effective_end"], "version"
        ).selectExpr(
            key,
            "struct(*) AS in_force",
            f"least(int(ceil(log2({duration_sql}) / {_BITS_PER_SCALE})) * {_BITS_PER_SCALE}, 63) AS _scale",
        )
    )
    first_bin_sql = "shiftright(unix_micros(in_force.effective_start), _scale)"
    last_bin_sql = "shiftright(unix_micros(in_force.effective_end) - 1, _scale)"
    binned_intervals = intervals.selectExpr(
        "*", f"explode(sequence({first_bin_sql}, {last_bin_sql})) AS _cell"
    )

    timestamps = materialize_if_expensive(df.select(key, time_column).distinct())
    probes = lookup_join(
        timestamps,
        intervals.select(key, "_scale").distinct(),
        [key],
        spread=[time_column],
    )
    matches = (
        probes.withColumn(
            "_cell", F.expr(f"shiftright(unix_micros({time_column}), _scale)")
        )
        .join(binned_intervals, [key, "_scale", "_cell"])
        .filter(
            f"in_force.effective_start <= {time_column} AND {time_column} < in_force.effective_end"
        )
        .select(key, time_column, "in_force")
    )
    return lookup_join(
        df,
        latest(matches, [key, time_column], "in_force.version"),
        [key, time_column],
        spread,
    )
