"""Evidence cache: compute only tool results not yet stored for the current build.

A request is a tool name and its parameters. Its cache key is the SHA-256 of the tool,
the parameters as canonical JSON and the build version, so results from another build are
never reused. Hits are found with a semi join, misses with an anti join, and only the
misses are computed; the output flags which rows came from the cache.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CACHE_COLUMNS = ["cache_key", "tool_name", "params", "build_version", "result"]

# The parameters that every tool takes.
DAY_PARAMETERS = ("city_id", "dt")


def cache_key(tool: Column, params: Column, build_version: str) -> Column:
    return F.sha2(F.concat_ws("|", tool, params, F.lit(build_version)), 256)


def canonical_params(arguments: Column) -> Column:
    """All parameters of a tool call as JSON text, sorted by name; arguments that are no JSON
    object count as none."""
    given = F.array_sort(F.map_entries(F.from_json(arguments, "map<string,string>")))
    single = F.filter(given, lambda e, i: (i == 0) | (F.get(given, i - 1)["key"] != e["key"]))
    return F.coalesce(F.to_json(F.map_from_entries(single)), F.lit("{}"))


def per_day(rows: DataFrame) -> DataFrame:
    """A result with several rows per city-day as one row with a sorted list of them."""
    values = [c for c in rows.columns if c not in DAY_PARAMETERS]
    return rows.groupBy(*DAY_PARAMETERS).agg(F.sort_array(F.collect_list(F.struct(*values))).alias("rows"))


def tool_results(requests: DataFrame, tools: dict[str, DataFrame]) -> DataFrame:
    """Look up (cache_key, tool_name, params) requests in the tools' results.

    ``tools`` gives each tool's results for every city-day, one row each. The result is the row
    as JSON. It is null for an unknown tool, a day without a result and a request with parameters
    other than the city and the date, which these results do not answer.
    """
    names = F.json_object_keys("params")
    keyed = requests.select(
        "cache_key", "tool_name", "params",
        F.when(F.size(F.array_except(names, F.lit(list(DAY_PARAMETERS)))) == 0,
               F.get_json_object("params", "$.city_id").try_cast("long")).alias("city_id"),
        F.try_to_date(F.get_json_object("params", "$.dt")).alias("dt"))
    found = [rows.select(F.lit(name).alias("tool_name"), *DAY_PARAMETERS,
                         F.to_json(F.struct(*rows.columns)).alias("result")) for name, rows in tools.items()]
    return (keyed.join(reduce(DataFrame.unionByName, found), ["tool_name", *DAY_PARAMETERS], "left")
            .select("cache_key", "tool_name", "params", "result"))


def cached_evidence(requests: DataFrame, cache: DataFrame | None, build_version: str,
                    compute: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Answer ``requests`` (tool_name, params) from ``cache`` where possible.

    Returns the answered requests with a ``cache_hit`` flag, and the rows to add to the
    cache: all computed misses. One without a result is stored too, so it is computed once.
    """
    keyed = (requests.select("tool_name", "params").distinct()
             .withColumn("cache_key", cache_key(F.col("tool_name"), F.col("params"), build_version)))
    if cache is None:
        hits = keyed.filter(F.lit(False)).withColumn("result", F.lit(None).cast("string"))
        misses = keyed
    else:
        current = cache.filter(F.col("build_version") == build_version).select("cache_key", "result")
        hits = keyed.join(current, "cache_key", "inner")
        misses = keyed.join(current, "cache_key", "left_anti")
    computed = compute(misses.select("cache_key", "tool_name", "params"))
    answered = (hits.select("cache_key", "tool_name", "params", "result",
                            F.lit(True).alias("cache_hit"))
                .unionByName(computed.select("cache_key", "tool_name", "params", "result",
                                             F.lit(False).alias("cache_hit"))))
    new_rows = computed.select("cache_key", "tool_name", "params", F.lit(build_version).alias("build_version"), "result")
    return answered, new_rows
