"""Developer and publisher analytics: scorecards, market share, release history and connected companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.listing import (
    RELEASE_YEARS,
    UNKNOWN_STUDIO,
    owner_range,
    released_within,
)
from gameshelf.functions.lists import SEPARATOR, token_set
from gameshelf.functions.parsing import is_finite
from gameshelf.functions.ratings import is_popular
from gameshelf.operators.cleaning import (
    STUDIO_COLUMNS,
    drop_null_keys,
    fill_unknown_studio,
)
from gameshelf.operators.components import connected_components
from gameshelf.operators.genres import explode_by_genre
from gameshelf.operators.lookup import lookup_join
from gameshelf.operators.ordering import with_running_totals_and_lags
from gameshelf.sources.scratch import snapshot


def developer_scorecard(games: DataFrame) -> DataFrame:
    """Summarize each studio's games, publishers, release dates, average price, popular games and main genre.

    A co-developed game counts toward each of its studios.
    """
    studio_games = games.withColumn(
        "studio", F.explode(token_set(F.coalesce("developer", F.lit(UNKNOWN_STUDIO))))
    )
    price = F.col("price")
    metrics = studio_games.groupBy("studio").agg(
        F.count("*").alias("games"),
        F.count_distinct("publisher").alias("publishers"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        F.avg(F.when((price >= 0) & is_finite(price), price)).alias("avg_price"),
        F.count_if(is_popular()).alias("popular_games"),
    )
    main_genres = (
        explode_by_genre(studio_games)
        .groupBy("studio", "genre")
        .count()
        .groupBy("studio")
        .agg(F.min(F.struct(-F.col("count"), "genre"))["genre"].alias("main_genre"))
    )
    return metrics.join(main_genres, "studio", "left")


def publisher_owner_share(games: DataFrame) -> DataFrame:
    """Rank publishers by estimated copies owned, with their market share and cumulative share.

    A game's estimate is the midpoint of its highest owner range. Ties get the same rank and cumulative share.
    """
    bounds = owner_range(F.col("owners"))
    # Twice the midpoint is an integer, so sums are exact and ties do not depend on summation order.
    doubled_owners = F.col("doubled")
    per_game = (
        fill_unknown_studio(drop_null_keys(games, ["appid"]))
        .select("publisher", "appid", bounds.alias("range"))
        .groupBy("publisher", "appid")
        .agg(
            F.max(F.col("range.owners_low") + F.col("range.owners_high")).alias(
                "doubled"
            )
        )
        .filter(doubled_owners.isNotNull())
    )
    doubled_total = F.sum(doubled_owners.cast("decimal(18,0)"))
    publishers = snapshot(
        per_game.groupBy("publisher").agg(
            F.count("*").alias("games"), doubled_total.alias("doubled")
        )
    )

    tie_groups = publishers.groupBy("doubled").agg(
        F.count("*").alias("tied"), F.sum("doubled").alias("owned")
    )
    ranked = with_running_totals_and_lags(
        tie_groups,
        [],
        [-doubled_owners],
        totals={"ahead": F.col("tied"), "owned_ahead": F.col("owned")},
    )
    market_total = publishers.agg(F.sum("doubled").cast("double")).scalar()
    market_shares = ranked.select(
        "doubled",
        (doubled_owners.cast("double") / 2).alias("est_owners"),
        (F.col("ahead") + 1).alias("place"),
        F.try_divide(doubled_owners.cast("double"), market_total).alias("share"),
        F.try_divide(
            (F.col("owned_ahead") + F.col("owned")).cast("double"), market_total
        ).alias("cumulative_share"),
    )
    return lookup_join(publishers, snapshot(market_shares), ["doubled"]).drop("doubled")


def developer_release_history(
    games: DataFrame, years: tuple[int, int] = RELEASE_YEARS
) -> DataFrame:
    """Return each game's release number, days since the previous release and prior popular games, per developer."""
    release_date = F.col("release_date")
    releases = (
        drop_null_keys(games, ["developer", "appid"])
        .filter(released_within(release_date, years))
        .groupBy("developer", "appid")
        .agg(
            F.min(release_date).alias("release_date"),
            F.max(is_popular().cast("int")).alias("label"),
        )
    )
    history = with_running_totals_and_lags(
        releases,
        ["developer"],
        ["release_date", "appid"],
        totals={"earlier": F.lit(1), "earlier_popular": F.col("label")},
        previous={"previous_date": release_date},
    )
    return history.select(
        *releases.columns,
        (F.col("earlier") + 1).alias("release_no"),
        F.datediff(release_date, "previous_date").alias("days_since_previous"),
        "earlier_popular",
    )


def studio_groups(games: DataFrame) -> DataFrame:
    """Group companies into connected components by shared games, each named after the company that sorts first."""
    studio_names = token_set(F.concat_ws(SEPARATOR, *STUDIO_COLUMNS))
    companies = F.filter(
        studio_names, lambda name: (F.trim(name) != "") & (name != UNKNOWN_STUDIO)
    )
    # Linking each company in a listing to the first one gives the same components as linking all pairs.
    edges = snapshot(
        games.select(*STUDIO_COLUMNS)
        .distinct()
        .select(companies.alias("companies"))
        .withColumn("anchor", F.array_min("companies"))
        .select(F.explode("companies").alias("company"), "anchor")
    )
    components = connected_components(edges).withColumnRenamed("node", "company")
    members = snapshot(
        edges.select("company")
        .distinct()
        .join(components, "company", "left")
        .withColumn("component", F.coalesce("component", "company"))
    )
    groups = members.groupBy("component").agg(
        F.min("company").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(members, snapshot(groups), ["component"]).drop("component")
