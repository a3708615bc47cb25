"""Geographic lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lower, split, trim

from tallyforge.sources.tables import small_table

# ISO 3166 codes of the investment markets that have English as an official language.
ENGLISH_SPEAKING_COUNTRIES = (
    "USA",
    "GBR",
    "IND",
    "CAN",
    "AUS",
    "SGP",
    "IRL",
    "NZL",
    "ZAF",
    "NGA",
)

# The 50 US states: postal code, name, and longitude and latitude of the geographic centre.
US_STATES = (
    ("AL", "Alabama", -86.8, 32.8),
    ("AK", "Alaska", -152.3, 64.1),
    ("AZ", "Arizona", -111.7, 34.3),
    ("AR", "Arkansas", -92.4, 34.9),
    ("CA", "California", -119.5, 37.2),
    ("CO", "Colorado", -105.5, 39.0),
    ("CT", "Connecticut", -72.7, 41.6),
    ("DE", "Delaware", -75.5, 39.0),
    ("FL", "Florida", -82.4, 28.6),
    ("GA", "Georgia", -83.4, 32.6),
    ("HI", "Hawaii", -156.3, 20.8),
    ("ID", "Idaho", -114.6, 44.4),
    ("IL", "Illinois", -89.2, 40.0),
    ("IN", "Indiana", -86.3, 39.9),
    ("IA", "Iowa", -93.5, 42.1),
    ("KS", "Kansas", -98.4, 38.5),
    ("KY", "Kentucky", -85.3, 37.5),
    ("LA", "Louisiana", -92.0, 31.1),
    ("ME", "Maine", -69.2, 45.4),
    ("MD", "Maryland", -76.8, 39.1),
    ("MA", "Massachusetts", -71.8, 42.3),
    ("MI", "Michigan", -85.4, 44.3),
    ("MN", "Minnesota", -94.3, 46.3),
    ("MS", "Mississippi", -89.7, 32.7),
    ("MO", "Missouri", -92.5, 38.4),
    ("MT", "Montana", -109.6, 47.1),
    ("NE", "Nebraska", -99.8, 41.5),
    ("NV", "Nevada", -116.6, 39.3),
    ("NH", "New Hampshire", -71.6, 43.7),
    ("NJ", "New Jersey", -74.7, 40.2),
    ("NM", "New Mexico", -106.1, 34.4),
    ("NY", "New York", -75.5, 43.0),
    ("NC", "North Carolina", -79.4, 35.6),
    ("ND", "North Dakota", -100.5, 47.5),
    ("OH", "Ohio", -82.8, 40.3),
    ("OK", "Oklahoma", -97.5, 35.6),
    ("OR", "Oregon", -120.6, 43.9),
    ("PA", "Pennsylvania", -77.8, 40.9),
    ("RI", "Rhode Island", -71.6, 41.7),
    ("SC", "South Carolina", -80.9, 33.9),
    ("SD", "South Dakota", -100.2, 44.4),
    ("TN", "Tennessee", -86.4, 35.9),
    ("TX", "Texas", -99.3, 31.5),
    ("UT", "Utah", -111.7, 39.3),
    ("VT", "Vermont", -72.7, 44.1),
    ("VA", "Virginia", -78.9, 37.5),
    ("WA", "Washington", -120.4, 47.4),
    ("WV", "West Virginia", -80.6, 38.6),
    ("WI", "Wisconsin", -90.0, 44.6),
    ("WY", "Wyoming", -107.6, 43.0),
)


def us_states(spark: SparkSession) -> DataFrame:
    """Return the US states as a lookup table of exactly 50 rows."""
    schema = "state_code string, state_name string, longitude double, latitude double"
    return small_table(spark, US_STATES, schema)


def parse_country_list(pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Parse `page_text` into distinct `entry` values with a `country_code` and `mentions` count.

    Entries are split on line breaks, commas or multiple spaces and matched case-insensitively
    against `country_name`. Unmatched entries, such as headings, get a null code. Entries that
    match several countries produce one row per match.
    """
    tokens = pages.select(explode(split("page_text", r"[,\r\n]| {2,}")).alias("piece"))
    entries = (
        tokens.groupBy(trim(lower("piece")).alias("entry"))
        .count()
        .filter("entry != ''")
    )
    codes = countries.select(trim(lower("country_name")).alias("entry"), "country_code")
    joined = entries.join(codes.dropna().distinct(), "entry", "left")
    return joined.selectExpr("entry", "country_code", "count AS mentions")
