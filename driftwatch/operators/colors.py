"""Route colours: exact and longest-contained-name matches.

The colour table is a small dimension, but its size is not assumed: joins are
left to Spark's planner, which broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles (and
adaptive execution revisits the choice with run-time sizes).

The "group name contained in the route name" match is a theta join. Rather
than a nested loop over every route and colour row, each route name is
expanded into its distinct upper-cased substrings (a name of length L has at
most L(L+1)/2 + 1) and joined on equality with the upper-cased group name.
Group names holding LIKE wildcards (``%``, ``_``)
cannot be matched by equality; only those rows go through a LIKE condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.schemas import DEFAULT_HEX_COLOR, DEFAULT_TEXT_HEX_COLOR

COLOR_FIELDS = ["route_group_name", "hex_color", "text_hex_color"]


def _with_defaults(df: DataFrame, name_col: str = "route_short_name") -> DataFrame:
    return df.withColumns({
        "route_group_name": F.coalesce(F.col("route_group_name"), F.col(name_col)),
        "hex_color": F.coalesce(F.col("hex_color"), F.lit(DEFAULT_HEX_COLOR)),
        "text_hex_color": F.coalesce(F.col("text_hex_color"), F.lit(DEFAULT_TEXT_HEX_COLOR)),
    })


def attach_colors_exact(df: DataFrame, colors: DataFrame) -> DataFrame:
    """Left-join the distinct colour rows whose ``route_short_name`` equals the
    row's exactly; unmatched rows take the route name and default colours.
    A name listed with two colours gives two rows."""
    palette = colors.select("route_short_name", *COLOR_FIELDS).distinct()
    joined = df.join(palette, on="route_short_name", how="left")
    return _with_defaults(joined)


def _substrings(name: F.Column) -> F.Column:
    """All distinct substrings of ``name`` (empty string included)."""
    n = F.length(name)
    nested = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.transform(F.sequence(i, n), lambda j: F.substring(name, i, j - i + 1)),
    )
    return F.array_distinct(F.concat(
        F.array(F.lit("")),
        F.when(n > 0, F.flatten(nested)).otherwise(F.array().cast("array<string>")),
    ))


def color_candidates(names: DataFrame, colors: DataFrame) -> DataFrame:
    """Every (route name, colour group) pair whose group name occurs in the
    route name ignoring case. ``names`` holds distinct ``route_short_name``
    values. '' matches every route; a null group name matches none."""
    groups = colors.select(*COLOR_FIELDS).distinct().where(F.col("route_group_name").isNotNull())
    is_pattern = F.col("route_group_name").rlike("[%_]")
    plain = groups.where(~is_pattern).withColumn("_needle", F.upper("route_group_name"))
    patterns = groups.where(is_pattern)

    exploded = names.select(
        "route_short_name",
        F.explode(_substrings(F.upper("route_short_name"))).alias("_needle"))
    plain_hits = exploded.join(plain, on="_needle", how="inner").drop("_needle")

    pattern_hits = names.join(
        patterns,
        F.like(F.upper(F.col("route_short_name")),
               F.concat(F.lit("%"), F.upper(F.replace("route_group_name", F.lit("\\"), F.lit("\\\\"))), F.lit("%"))),
        "inner",
    )
    return plain_hits.unionByName(pattern_hits)


def attach_colors_longest_match(df: DataFrame, colors: DataFrame,
                                per: list[str] | None = None,
                                tie_cols: list[str] | None = None) -> DataFrame:
    """Give each row of ``df`` the colours of the longest colour-group name
    contained in its ``route_short_name`` (ignoring case; ``%`` and ``_`` in a
    group name act as LIKE wildcards), keeping one row per ``per`` group.

    Ties go to the smallest of ``tie_cols``, then group name, colour and text
    colour (after defaults). With no candidate the group name is the route
    name and the colours are the defaults.
    """
    per = per or ["route_id", "route_short_name"]
    tie_cols = list(tie_cols or [])
    names = df.select("route_short_name").where(F.col("route_short_name").isNotNull()).distinct()
    cands = color_candidates(names, colors)
    joined = df.join(cands, on="route_short_name", how="left")
    joined = joined.withColumn("_match_len", F.length(F.coalesce(F.col("route_group_name"), F.lit(""))))
    joined = _with_defaults(joined)
    order = ([F.col("_match_len").desc()]
             + [F.col(c).asc_nulls_first() for c in tie_cols]
             + [F.col(c).asc_nulls_first() for c in COLOR_FIELDS])
    w = Window.partitionBy(*[F.col(c) for c in per]).orderBy(*order)
    return (joined.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank", "_match_len"))


# --- The same matches, stated in SQL (DuckDB dialect); used to cross-check. ---

LONGEST_MATCH_COLORS_SQL = """
WITH routes AS (SELECT DISTINCT route_id, route_short_name FROM departure_snapshots
                WHERE route_short_name IS NOT NULL),
groups AS (SELECT DISTINCT route_group_name AS g_name, hex_color AS g_hex, text_hex_color AS g_text
           FROM route_colors WHERE route_group_name IS NOT NULL),
joined AS (
  SELECT r.route_id, r.route_short_name,
    coalesce(g.g_name, r.route_short_name) AS route_group_name,
    coalesce(g.g_hex, '808285') AS hex_color, coalesce(g.g_text, 'ffffff') AS text_hex_color,
    length(coalesce(g.g_name, '')) AS match_len
  FROM routes r LEFT JOIN groups g
    ON upper(r.route_short_name) LIKE '%' || upper(g.g_name) || '%'
)
SELECT route_id, route_short_name, route_group_name, hex_color, text_hex_color FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id, route_short_name
    ORDER BY match_len DESC, route_group_name, hex_color, text_hex_color) AS rn
  FROM joined) WHERE rn = 1"""

EXACT_MATCH_COLORS_SQL = """
WITH routes AS (SELECT DISTINCT route_id, route_short_name FROM departure_snapshots),
palette AS (SELECT DISTINCT route_short_name, route_group_name, hex_color, text_hex_color
            FROM route_colors)
SELECT r.route_id, r.route_short_name,
  coalesce(c.route_group_name, r.route_short_name) AS route_group_name,
  coalesce(c.hex_color, '808285') AS hex_color,
  coalesce(c.text_hex_color, 'ffffff') AS text_hex_color
FROM routes r LEFT JOIN palette c ON c.route_short_name = r.route_short_name"""
