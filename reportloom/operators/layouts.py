"""Recognising report sections by their column names in a table of layouts, however many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names that more layouts have are common: they say little about which layout a section has.
COMMON = 100


def recognise_layouts(sections: DataFrame, layouts: DataFrame, common: int = COMMON) -> DataFrame:
    """The layout that shares most column names with each section: (path, section, site, kind, shared).

    `sections` has path, section and columns; `layouts` has site, position, kind and columns. Names count once and compare
    exactly; null and empty ones never count. Ties, even at zero, go to the lowest site, then position. Sections whose
    columns are null are left out; without layouts, the result is empty.

    An index from name to layout finds the candidates. A common name would bring most layouts, so only layouts with a
    rare name in common are compared one by one. The others can win by common names alone, and there all layouts with the same common
    names are equal: the first of them stands for all. `common` affects speed only.
    """
    names = F.array_sort(F.array_distinct(F.filter("columns", lambda c: c.isNotNull() & (c != ""))))
    place = F.struct("site", "position", "kind")
    lowest = layouts.agg(F.min(place).alias("first")).first()["first"]
    if lowest is None:
        return sections.limit(0).selectExpr("path", "section", "0 AS site", "'' AS kind", "0 AS shared")

    postings = layouts.select(place.alias("layout"), F.explode(names).alias("name"))
    often = postings.groupBy("name").agg((F.count("*") > common).alias("often"))
    postings = postings.join(often, "name")
    frequent = postings.groupBy("layout").agg(F.array_sort(F.collect_set(F.when(F.col("often"), F.col("name")))).alias("frequent"))
    rare = postings.where(~F.col("often")).select("name", "layout").join(frequent, "layout")
    alike = frequent.groupBy("frequent").agg(F.min("layout").alias("layout")).select("layout", F.explode("frequent").alias("name"))

    sets = sections.where(F.col("columns").isNotNull()).select("path", "section", names.alias("names"))
    named = sets.select("names").distinct().select("names", F.explode("names").alias("name"))
    by_rare = named.join(rare, "name").groupBy("names", "layout", "frequent").agg(F.count("*").alias("n"))
    by_rare = by_rare.select("names", "layout", (F.col("n") + F.size(F.array_intersect("names", "frequent"))).alias("shared"))
    by_common = named.join(alike, "name").groupBy("names", "layout").agg(F.count("*").alias("shared"))
    order = F.struct((-F.col("shared")).alias("less"), "layout")
    best = by_rare.union(by_common).groupBy("names").agg(F.min(order).alias("best"))
    found = sets.join(best, "names", "left")
    return found.select(
        "path", "section",
        F.coalesce("best.layout.site", F.lit(lowest["site"])).alias("site"),
        F.coalesce("best.layout.kind", F.lit(lowest["kind"])).alias("kind"),
        F.coalesce(-F.col("best.less"), F.lit(0)).cast("int").alias("shared"),
    )
