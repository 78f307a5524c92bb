"""Map postal codes to planning regions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.functions.parsing import array_sql

UNKNOWN_REGION = "Unknown"

# The postal sectors (a code's first two digits) of each region, as inclusive ranges.
REGION_SECTORS = {
    "Central": ((1, 37),),
    "East": ((38, 52),),
    "Northeast": ((53, 57), (79, 82)),
    "West": ((58, 71),),
    "North": ((72, 73), (75, 78)),
}

_SECTOR_REGIONS = {
    sector: name
    for name, ranges in REGION_SECTORS.items()
    for first, last in ranges
    for sector in range(first, last + 1)
}


def region(postal_code: str = "postal_code") -> Column:
    """Look up the region for a postal code, returning ``Unknown`` if the code is missing or unmapped."""
    regions = tuple(
        _SECTOR_REGIONS.get(sector, UNKNOWN_REGION) for sector in range(100)
    )
    sector = rf"if({postal_code} RLIKE r'\A\d\d', int(left({postal_code}, 2)), 0)"
    return F.expr(f"{array_sql(regions)}[{sector}]")
