"""Feature engineering queries, end to end or one step at a time. Vectors are returned as plain columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.jobs import preparation
from gameshelf.ml import drift, genre_features
from gameshelf.ml.catalog_features import CatalogEncoder
from gameshelf.ml.encoding import Dictionary, Scale, assemble_vector, to_weighted_rows
from gameshelf.ml.genre_features import (
    FEATURE_SOURCES,
    NUMERIC_FEATURES,
    GenreEncoder,
    genre_rows,
)
from gameshelf.ml.splits import held_out
from gameshelf.operators import audience
from gameshelf.operators.cleaning import RATING_COLUMNS
from gameshelf.plans.cleaning import load_cleaned_columns
from gameshelf.schema import CATALOG_COLUMNS, GAME_KEY
from gameshelf.sources.csv_lines import split_records
from gameshelf.sources.scratch import new_scratch_path, scratch_table, snapshot
from gameshelf.sources.tables import (
    catalog_lines,
    game_catalog,
    new_releases,
    raw_catalog,
)

_GENRE_ROW_COLUMNS = ("row_id", "genre_no", "genre")


def _nonzero_entries(
    df: DataFrame, key_columns: tuple[str, ...], vector_column: str
) -> DataFrame:
    """Explode a vector column into a sparse matrix: one row per key and nonzero ``slot``, with its ``value``."""
    unwrapped = df.select(*key_columns, F.unwrap_udt(vector_column).alias("held"))
    # Only sparse vectors have indices, and MLlib keeps a vector dense only if most of its entries are nonzero.
    entries = unwrapped.select(
        *key_columns,
        "held.indices",
        F.posexplode_outer("held.values").alias("place", "value"),
    )
    slot = F.coalesce(F.get("indices", "place"), "place")
    return entries.filter(F.col("value") != 0).select(
        *key_columns, slot.alias("slot"), "value"
    )


def _load_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_catalog(spark, data_dir).select(*GAME_KEY, *RATING_COLUMNS)


def _materialize_cleaned_games(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    """Materialize the cleaned games with a non-null ``column``, so cleaning runs once for fitting and encoding."""
    return snapshot(
        load_cleaned_columns(spark, data_dir, column).select(*GAME_KEY, column).dropna()
    )


def _encode_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = genre_rows(raw_catalog(spark, data_dir))
    encoder = GenreEncoder.fit(to_weighted_rows(df, FEATURE_SOURCES))
    encoder.genres.require_choice()
    return encoder.encode(df).withColumn("feature_count", F.lit(encoder.feature_count))


def _one_hot_encode(df: DataFrame, column: str) -> DataFrame:
    dictionary = Dictionary.fit(df, column)
    dictionary.require_choice()
    slot_columns = {
        "slot": dictionary.slot(F.col("index")),
        "slot_count": F.lit(dictionary.slots),
    }
    return dictionary.with_index(df, "index").withColumns(slot_columns).drop("index")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the archived CSV files, and return the exported games with their features."""
    records = split_records(catalog_lines(spark, data_dir)).select(
        "line_id", *CATALOG_COLUMNS
    )
    raw = scratch_table(preparation.parse_raw_listings(records))
    return preparation.export_features(raw, "line_id", new_scratch_path(spark))


def new_release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the new releases with a saved dictionary and scaler fitted on the catalog."""
    encoder_path = new_scratch_path(spark)
    CatalogEncoder.fit(game_catalog(spark, data_dir)).save(encoder_path)
    encoded = CatalogEncoder.load(spark, encoder_path).encode(
        new_releases(spark, data_dir)
    )
    return encoded.select(
        *GAME_KEY, "platforms_index", "scaled_playtime", "centred_playtime", "usable"
    )


def new_release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in genres, platforms, prices and achievements between the catalog and the new releases."""
    return drift.compute_feature_drift(
        game_catalog(spark, data_dir), new_releases(spark, data_dir)
    )


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's total review count, positive share, review tier and popularity label."""
    return audience.with_rating_features(_load_review_counts(spark, data_dir)).drop(
        *RATING_COLUMNS
    )


def genre_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's genre dictionary: each genre's frequency, index and one-hot slot."""
    dictionary = Dictionary.fit(genre_rows(game_catalog(spark, data_dir)), "genre")
    dictionary.require_choice()
    return dictionary.table.select(
        "genre",
        "occurrences",
        F.col("index").alias("genre_index"),
        dictionary.slot(F.col("index")).alias("slot"),
        F.lit(dictionary.slots).alias("slot_count"),
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the model's labelled rows with raw and scaled vectors, and return the features as scalar columns."""
    scaled_columns = ("scaled_genre", "scaled_price", "scaled_achievements")
    output_columns = [
        *_GENRE_ROW_COLUMNS,
        "label",
        "genre_slot",
        *scaled_columns,
        "feature_count",
    ]
    materialized = scratch_table(
        _encode_genre_rows(spark, data_dir).select(
            *output_columns, "rawFeatures", "features"
        )
    )
    return materialized.select(output_columns)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two deterministic 80/20 splits of the model's rows: by row, and by game so no game is in both sets."""
    return genre_rows(raw_catalog(spark, data_dir)).select(
        *_GENRE_ROW_COLUMNS,
        "appid",
        held_out("row_id", "genre_no").alias("test_by_row"),
        held_out("appid").alias("test_by_game"),
    )


def total_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's total review count, or null if either count is missing."""
    return audience.with_total_ratings(_load_review_counts(spark, data_dir))


def positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's share of positive reviews, or null if it has no reviews or a count is missing."""
    return audience.with_positive_share(_load_review_counts(spark, data_dir))


def rating_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's review tier, defaulting to the lowest if its positive share is null."""
    return audience.with_review_tier(_load_review_counts(spark, data_dir))


def popularity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing by whether it has more than ten positive reviews for every negative one."""
    return audience.with_popularity_label(_load_review_counts(spark, data_dir))


def index_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each cleaned game's platform list by descending frequency."""
    games = _materialize_cleaned_games(spark, data_dir, "platforms")
    return Dictionary.fit(games, "platforms").with_index(games, "platforms_index")


def onehot_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each cleaned game's platform list, returning the active slot and the slot count."""
    return _one_hot_encode(
        _materialize_cleaned_games(spark, data_dir, "platforms"), "platforms"
    )


def vectorize_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cleaned games' non-null playtimes to one-element vectors, serialized in the export format."""
    games = load_cleaned_columns(spark, data_dir, "average_playtime").dropna(
        subset="average_playtime"
    )
    vectors = assemble_vector(games, ["average_playtime"], "average_playtime_vec")
    return vectors.select(*GAME_KEY, F.col("average_playtime_vec").cast("string"))


def scale_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the cleaned games' non-null playtimes to unit standard deviation."""
    games = _materialize_cleaned_games(spark, data_dir, "average_playtime")
    return games.withColumn(
        "scaled_playtime",
        Scale.fit(games, "average_playtime").apply(F.col("average_playtime")),
    )


def assemble_catalog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned games' vectors (scaled playtime, price, review count, platforms) as a sparse matrix."""
    cleaned = load_cleaned_columns(
        spark, data_dir, "platforms", "average_playtime", "price", *RATING_COLUMNS
    )
    games = snapshot(audience.with_total_ratings(cleaned))
    return _nonzero_entries(
        CatalogEncoder.fit(games).with_vectors(games), GAME_KEY, "rawFeatures"
    )


def cast_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw row's price and achievements to doubles for model input. Unparseable values become null."""
    return genre_features.cast_numeric_features(
        raw_catalog(spark, data_dir).select("row_id", *NUMERIC_FEATURES)
    )


def tokenize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's genres as the model's lowercase, non-empty tokens, along with the token count."""
    tokenized = genre_features.tokenize_genres(raw_catalog(spark, data_dir))
    return tokenized.select(
        "row_id",
        F.array_join("genre_tokens", ";").alias("genres"),
        F.array_size("genre_tokens").alias("genre_count"),
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each complete raw row into one labelled row per genre."""
    return genre_rows(raw_catalog(spark, data_dir)).select(
        *_GENRE_ROW_COLUMNS, *GAME_KEY, "label"
    )


def index_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each model row's genre by descending frequency."""
    df = genre_rows(raw_catalog(spark, data_dir))
    return (
        Dictionary.fit(df, "genre")
        .with_index(df, "genre_index")
        .select(*_GENRE_ROW_COLUMNS, "genre_index")
    )


def onehot_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each model row's genre, returning the active slot and the slot count."""
    return _one_hot_encode(
        genre_rows(raw_catalog(spark, data_dir)).select(*_GENRE_ROW_COLUMNS), "genre"
    )


def assemble_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's unscaled vectors (one-hot genre, price, achievements) as a sparse matrix."""
    return _nonzero_entries(
        _encode_genre_rows(spark, data_dir), ("row_id", "genre_no"), "rawFeatures"
    )


def scale_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's vectors as a sparse matrix, with each feature scaled to unit standard deviation."""
    return _nonzero_entries(
        _encode_genre_rows(spark, data_dir), ("row_id", "genre_no"), "features"
    )
