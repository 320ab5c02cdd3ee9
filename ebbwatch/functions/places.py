"""Derive the state and census region from a location such as `Town-Town, KY-IN`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import as_column

# State postal codes for each of the four US Census Bureau regions.
CENSUS_REGIONS = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT",
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI",
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV",
    "West": "AK AZ CA CO HI ID MT NM NV OR UT WA WY",
}


def extract_state_field(location: Column | str = "location") -> Column:
    """Return the second comma-separated field, untrimmed, or null if there is no comma."""
    return F.get(F.split(location, ","), 1)


def extract_state_code(state: Column | str) -> Column:
    """Return the first postal code in a state field, e.g. `KY` for ` KY-IN`."""
    return F.substring_index(F.trim(state), "-", 1)


def census_region(code: Column | str) -> Column:
    """Map an uppercase state code to its census region, or null if the code is unknown."""
    code = as_column(code)
    return F.coalesce(
        *(
            F.when(code.isin(codes.split()), region)
            for region, codes in CENSUS_REGIONS.items()
        )
    )
