"""Linear models over token sets, such as a game's genres, with one weight per token and no vocabulary size limit."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.lists import collection_literal, distinct_lowercase_tokens
from gameshelf.ml.encoding import WEIGHT_COLUMN, Dictionary
from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import new_scratch_path, snapshot

TOKENS_COLUMN = "tokens"


def with_genre_set(listings: DataFrame) -> DataFrame:
    """Add ``tokens``: a sorted array of distinct lowercase genres, empty if ``genres`` is null."""
    return listings.withColumn(
        TOKENS_COLUMN,
        F.sort_array(distinct_lowercase_tokens(F.coalesce("genres", F.lit("")))),
    )


@dataclass(frozen=True)
class TokenIndicators:
    """A multi-hot encoder with one feature per distinct value in the training data's ``tokens`` arrays."""

    dictionary: Dictionary

    @classmethod
    def fit(cls, df: DataFrame) -> "TokenIndicators":
        """Build the vocabulary by indexing every distinct token."""
        return cls(
            Dictionary.fit(df.select(F.explode(TOKENS_COLUMN).alias("token")), "token")
        )

    def for_fitting(
        self, weighted_df: DataFrame, numeric_features: Sequence[Column] = ()
    ) -> DataFrame:
        """Materialise ``label``, ``weight`` and sparse ``features`` (numeric features, then multi-hot tokens)."""
        indexed_df = _lookup_token_values(
            weighted_df, self.dictionary.table, F.col("index") + len(numeric_features)
        )
        vector_struct = F.struct(
            F.lit(0).cast("tinyint").alias("type"),
            F.lit(len(numeric_features) + max(self.dictionary.size, 1)).alias("size"),
            F.concat(
                collection_literal(list(range(len(numeric_features))), "array<int>"),
                "_values",
            ).alias("indices"),
            F.concat(
                F.array(*numeric_features),
                F.array_repeat(F.lit(1.0), F.size("_values")),
            ).alias("values"),
        )
        # The struct matches MLlib's Parquet layout for sparse vectors, so it can be read back as a VectorUDT.
        encoded_df = indexed_df.select(
            "label", WEIGHT_COLUMN, vector_struct.alias("features")
        )
        scratch_path = new_scratch_path(weighted_df.sparkSession)
        encoded_df.write.parquet(scratch_path)
        return weighted_df.sparkSession.read.schema(
            encoded_df.schema[:-1].add("features", VectorUDT())
        ).parquet(scratch_path)

    def weights(self, coefficients: list[float]) -> DataFrame:
        """Materialise a lookup table of ``token`` and ``token_weight`` from the multi-hot coefficients."""
        weight = F.get(collection_literal(coefficients, "array<double>"), "index")
        return snapshot(
            self.dictionary.table.select("token", weight.alias("token_weight"))
        )


def with_token_weight_sum(
    df: DataFrame, weights_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the sum of the weights of each row's ``tokens`` as ``output_col``, ignoring unseen tokens."""
    weight_sum = F.aggregate("_values", F.lit(0.0), lambda acc, weight: acc + weight)
    return _lookup_token_values(df, weights_df, F.col("token_weight")).select(
        *df.columns, weight_sum.alias(output_col)
    )


def _lookup_token_values(
    df: DataFrame, lookup_df: DataFrame, value: Column
) -> DataFrame:
    """Add ``_values``: the sorted lookup values for a row's tokens. Each distinct token set is looked up once."""
    tokens_df = (
        df.select(TOKENS_COLUMN)
        .distinct()
        .withColumn("token", F.explode(TOKENS_COLUMN))
    )
    sorted_values = F.sort_array(F.collect_list(value)).alias("_values")
    values_df = (
        lookup_join(tokens_df, lookup_df, ["token"])
        .groupBy(TOKENS_COLUMN)
        .agg(sorted_values)
    )
    return lookup_join(df, snapshot(values_df), [TOKENS_COLUMN]).withColumn(
        "_values", F.coalesce("_values", F.array())
    )
