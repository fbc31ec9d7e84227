"""Judge URL captures by the block and allow lists in force when they were fetched.

A list entry says that from a moment on a pattern is blocked, allowed or no
longer listed.  Patterns are domains (``example.org``, which covers its
subdomains) or address prefixes (``www.example.org/ads``, by whole path
segments).  The dated entries of a pattern become intervals of validity; a
capture meets the intervals of its host's suffixes and of its path's prefixes
by an equi-join on the pattern, restricted to those that hold its fetch time.
Of several, the longest pattern decides.

Only DataFrame functions are used.  A lookup goes no deeper into a path than
the deepest listed pattern, so long addresses stay cheap, and takes no suffix
shorter than the shortest listed domain, so that not every capture of a
top-level domain is sent to the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What an entry does; of several for one pattern and moment, the first here holds.
ACTIONS = ["block", "allow", "remove"]

_ADDRESS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)(?::[0-9]*)?([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host without a trailing dot; empty if the address has none."""
    return F.rtrim(F.lower(F.regexp_extract(url, _ADDRESS, 1)), F.lit("."))


def lookup_patterns(url: Column, deepest: int, fewest_labels: int = 1) -> Column:
    """Patterns that cover an address: its host's suffixes of at least ``fewest_labels``, and its host with up to ``deepest`` path segments."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    none = F.array().cast("array<string>")
    suffixes = F.when(F.size(labels) >= fewest_labels, F.transform(
        F.sequence(F.lit(1), F.size(labels) - fewest_labels + 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    path = F.filter(F.split(F.regexp_extract(url, _ADDRESS, 2), "/", deepest + 2), lambda part: part != "")
    segments = F.slice(path, 1, deepest)
    prefixes = F.when(F.size(segments) > 0, F.transform(
        F.sequence(F.lit(1), F.size(segments)), lambda i: F.concat_ws("/", host, F.slice(segments, F.lit(1), i))))
    return F.when(host != "", F.array_distinct(F.concat(F.coalesce(suffixes, none), F.coalesce(prefixes, none))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(pattern, action, valid_from, valid_to)`` from entries ``(pattern, action, effective_at)``.

    An interval ends when the pattern's next entry takes effect (null: never).
    Entries with a null or an unknown action are ignored.
    """
    rank = F.array_position(F.lit(ACTIONS), F.col("action"))
    dated = (entries.where(F.col("pattern").isNotNull() & F.col("effective_at").isNotNull() & F.col("action").isin(ACTIONS))
             .groupBy(F.rtrim(F.lower("pattern"), F.lit("./")).alias("pattern"), F.col("effective_at").alias("valid_from"))
             .agg(F.min_by("action", rank).alias("action")))
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return dated.withColumn("valid_to", following).where("action != 'remove'").select("pattern", "action", "valid_from", "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url",
                    time_column: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed_as`` (block, allow or null), ``listed_by`` (the pattern) and ``blocked``.

    Captures without an address or a fetch time are unlisted and not blocked.
    Repeated captures are judged alike; columns of these three names are replaced.
    """
    intervals = validity_intervals(entries)
    depth, labels = F.size(F.split("pattern", "/")), F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))
    deepest, fewest = intervals.agg(F.max(depth), F.min(labels)).first()
    added = ["listed_as", "listed_by", "blocked"]
    captures = captures.drop(*added)
    seen = (captures.select(F.col(url_column).alias("_url"), F.col(time_column).alias("_time"))
            .where("_url IS NOT NULL AND _time IS NOT NULL"))
    lookups = seen.select("_url", "_time", F.explode(lookup_patterns(F.col("_url"), (deepest or 1) - 1, fewest or 1)).alias("pattern"))
    active = (F.col("_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to")))
    verdicts = (lookups.join(intervals, "pattern").where(active)
                .groupBy("_url", "_time")
                .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "action")).alias("_found")))
    same = (captures[url_column] == verdicts["_url"]) & (captures[time_column] == verdicts["_time"])
    return (captures.join(verdicts, same, "left")
            .withColumns({"listed_as": F.col("_found.action"), "listed_by": F.col("_found.pattern"),
                          "blocked": F.coalesce(F.col("_found.action") == "block", F.lit(False))})
            .drop("_url", "_time", "_found"))
