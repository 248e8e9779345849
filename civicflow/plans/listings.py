"""Real-estate listings: from raw text to a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.numeric import null_if_negative, to_double, to_long
from civicflow.functions.temporal import parse_date
from civicflow.functions.text import recode
from civicflow.session import new_run_dir
from civicflow.sinks import versioned
from civicflow.tables import read_table

# Spellings of property types and the type they stand for.
PROPERTY_TYPES = {
    "Multi-Family": "Multi Family", "Multi family": "Multi Family", "Multi Family,Townhouse": "Multi Family",
    "Co-Op": "Co-op", "Mobile": "Mobile/Manufactured", "Rentals": "Rental", "Commercial": "Non-Residential",
    "Condo|Co-op": "Condop",
}
AMOUNTS = ("current_price", "close_price", "contract_price", "list_price", "price_per_square_foot", "square_feet",
           "bedrooms", "bathrooms")
COUNTS = ("days_on_market", "cumulative_days_on_market", "building_year_opened")
DATES = ("close_date", "contract_date", "list_date", "date_exit_market")
#: The export's row number and its second copy of the state.
SURPLUS = ("unnamed_0", "state_1")


def typed_listings(raw: DataFrame) -> DataFrame:
    """Listings with a property id, typed; unknown (negative) amounts and impossible dates are null."""
    typed = {c: null_if_negative(to_double(c)) for c in AMOUNTS}
    typed |= {c: null_if_negative(to_long(c)) for c in COUNTS}
    typed |= {c: parse_date(c, ["yyyy-MM-dd"]) for c in DATES}
    typed |= {c: to_double(c) for c in ("latitude", "longitude")}
    typed["property_id"] = to_long("property_id")
    typed["property_type"] = recode(F.trim("property_type"), PROPERTY_TYPES, chained=False)
    typed["is_public_record"] = F.when(F.col("is_public_record").isin("True", "False"), F.col("is_public_record") == "True")
    # One and a half bedrooms is how some offices write a single one.
    typed["bedrooms"] = F.when(typed["bedrooms"] == 1.5, 1.0).otherwise(typed["bedrooms"])
    return raw.drop(*SURPLUS).withColumns(typed).where("property_id is not null")


def listing_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed listings as a table clustered by place, and return it."""
    table = new_run_dir(spark, "listings")
    versioned.write_table(typed_listings(read_table(spark, root, "listings")), table, cluster_by=["state", "zipcode"])
    return versioned.read_current(spark, table)
