"""Schemas, column lists and the staging rules of the results data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of a results file, in file order, with their header names.
RESULT_COLUMNS = ["id", "name", "sex", "age", "height", "weight", "team", "noc",
                  "games", "year", "season", "city", "sport", "event", "medal"]
HEADER_NAMES = ["ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC",
                "Games", "Year", "Season", "City", "Sport", "Event", "Medal"]

# A start is one athlete in one event at one edition: the result columns
# without the games label, which only repeats year and season.
START_COLUMNS = [c for c in RESULT_COLUMNS if c != "games"]

# Columns the staging schema declares NOT NULL.
REQUIRED_COLUMNS = ["id", "name", "team", "noc", "games", "year", "city",
                    "sport", "event"]

# Columns a start must carry to be keyed: the athlete and the entry's key.
ENTRY_KEY = ["noc", "year", "season", "city", "sport", "event"]
START_KEY = ["id"] + ENTRY_KEY

# Per-athlete attributes, constant for one person.
ATHLETE_COLUMNS = ["id", "name", "sex", "height", "weight"]

# Allowed values; a null passes a domain check.
DOMAINS = {"sex": ["M", "F"], "season": ["Summer", "Winter"]}

# Length limits in characters; trailing spaces do not count.
LENGTH_LIMITS = {"name": 200, "team": 200, "noc": 3, "games": 11, "city": 200,
                 "sport": 200, "event": 500, "medal": 10}
LOOKUP_LENGTH_LIMITS = {"noc": 3, "region": 50, "notes": 50}

# Declared types of the numeric CSV columns.
INTEGER_COLUMNS = ["id", "age", "height", "year"]
DECIMAL_COLUMNS = ["weight"]

# Medal words as stored in clean rows.
MEDALS = ["Gold", "Silver", "Bronze"]

# Scope of the study: editions from this year on, no art events.
MIN_YEAR = 1920
OUT_OF_SCOPE_SPORT = "Art%"

# The lookup row whose code differs from the one the results use.
RECODE_REGION = "Sandoria"
RECODE_NOC = "XSD"

RESULT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("weight", T.DecimalType(6, 1)),
    T.StructField("team", T.StringType()),
    T.StructField("noc", T.StringType()),
    T.StructField("games", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sport", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("medal", T.StringType()),
])

# Parsed CSV records keep the unconstrained decimal of the staging schema, and
# so does the written model, which takes both kinds of rows.
EXACT_WEIGHT = "decimal(38,18)"
PARSED_TYPES = {"id": "bigint", "age": "int", "height": "int", "year": "int",
                "weight": EXACT_WEIGHT}

LOOKUP_SCHEMA = T.StructType([
    T.StructField("noc", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("notes", T.StringType()),
])

SOURCE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("noc", T.StringType()),
    T.StructField("sport", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("medal", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("ref_feed_id", T.LongType()),
])
