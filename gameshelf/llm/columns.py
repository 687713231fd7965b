"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.operators.lookup import lookup_join


def to_valid_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def to_utf8_bytes(text: Column | str) -> Column:
    """Return the text's UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_digest(text: Column | str) -> Column:
    """Hash the text to a 16-byte join key, long enough to make accidental collisions negligible."""
    return F.unhex(F.substring(F.sha2(to_utf8_bytes(text), 256), 1, 32))


def key_by_digest(docs_df: DataFrame, text_col: str) -> DataFrame:
    """Key each document by ``digest``, nesting its columns in the ``doc`` struct to avoid name collisions."""
    return docs_df.select(
        F.struct("*").alias("doc"), text_digest(text_col).alias("digest")
    )


def join_by_digest(
    docs_df: DataFrame, text_col: str, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a materialized table with one row per ``digest``, tolerating heavily duplicated texts."""
    return lookup_join(key_by_digest(docs_df, text_col), lookup_df, ["digest"], how)


def unpack_with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and append the result columns, replacing any columns with the same names."""
    passthrough_cols = (
        name for name in df.schema["doc"].dataType.names if name.lower() not in results
    )
    results_df = df.select(
        "doc",
        F.struct(*(value.alias(name) for name, value in results.items())).alias(
            "results"
        ),
    )
    return results_df.select(
        *(F.col("doc")[name].alias(name) for name in passthrough_cols), "results.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sum, maximum or similar. Doubling the stride each step keeps long arrays cheap."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)
