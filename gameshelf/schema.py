"""Column definitions and schemas for the catalog datasets."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CATALOG_SCHEMA = StructType(
    [
        StructField("appid", LongType()),
        StructField("name", StringType()),
        StructField("release_date", DateType()),
        StructField("english", IntegerType()),
        StructField("developer", StringType()),
        StructField("publisher", StringType()),
        StructField("platforms", StringType()),
        StructField("required_age", IntegerType()),
        StructField("categories", StringType()),
        StructField("genres", StringType()),
        StructField("steamspy_tags", StringType()),
        StructField("achievements", LongType()),
        StructField("positive_ratings", LongType()),
        StructField("negative_ratings", LongType()),
        StructField("average_playtime", LongType()),
        StructField("median_playtime", LongType()),
        StructField("owners", StringType()),
        StructField("price", DoubleType()),
    ]
)
CATALOG_COLUMNS = tuple(CATALOG_SCHEMA.names)

# Composite key: appid should be unique, but real exports reuse IDs across titles.
GAME_KEY = ("appid", "name")

LIST_COLUMNS = ("platforms", "categories", "genres", "steamspy_tags")

# Loaded as strings because the cleaning step repairs these columns from their raw text.
UNPARSED_COLUMNS = ("release_date", "positive_ratings", "negative_ratings", "price")

STRING_CATALOG_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CATALOG_COLUMNS]
)

RAW_CATALOG_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        *(
            (
                STRING_CATALOG_SCHEMA[name]
                if name in UNPARSED_COLUMNS
                else CATALOG_SCHEMA[name]
            )
            for name in CATALOG_COLUMNS
        ),
    ]
)

_CLEANED_TYPE_OVERRIDES = {
    "release_date": StringType(),
    "average_playtime": DoubleType(),
}
CLEANED_CATALOG_SCHEMA = StructType(
    [
        *(
            StructField(
                field.name, _CLEANED_TYPE_OVERRIDES.get(field.name, field.dataType)
            )
            for field in CATALOG_SCHEMA
        ),
        StructField("release_year", IntegerType()),
    ]
)

CATALOG_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")

CATALOG_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("delisted", BooleanType()),
        *CATALOG_SCHEMA.fields,
    ]
)
