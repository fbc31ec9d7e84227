"""Find texts that are a known licence, by the digest of their canonical form.

The canonical form is lower case without copyright lines, with equivalent
spellings made one and every run of other characters than letters and digits
turned into one space.  Its SHA-256 is looked up among those of known
licences by a hash join.  Each document is looked up as a whole, and each of
its lines as a text of its own, which finds licence notices inside documents.

Everything is built from DataFrame functions.  Text is exploded and hashed
where it is read; only digests that match are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.llm.license_texts import LICENSE_DIGESTS, LICENSE_NOTICES, LICENSE_TEXTS
from skymetrics.sources.tables import read_table

COPYRIGHT_LINE = r"(?im)^[ \t/*#;-]*(?:copyright\b[ \t]*(?:©|\(c\)|[0-9]|by\b|<|\[)|©|\(c\)[ \t]*[0-9]|all rights reserved).*$"

# Variants that mean the same in a licence, each written as the second.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non infringement": "noninfringement", "non commercial": "noncommercial", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "merchantibility": "merchantability", "organisation": "organization",
    "favour": "favor", "acknowledgement": "acknowledgment", "https": "http",
}


def _plain(text: Column) -> Column:
    """Lower-case letters and digits of a text without copyright lines, runs of all else as one space; lines stay apart."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}\n]+", " ")


def _spelled(plain: Column, longest: int | None = None) -> Column:
    """A plain text in one line with equivalent spellings made one; null if it is over twice ``longest`` characters.

    Replacing spellings never halves a text, so such a text can't come out as short as ``longest``.
    """
    plain = F.trim(plain)
    spelled = F.concat(F.lit(" "), plain, F.lit(" "))
    for variant, form in SPELLINGS.items():
        spelled = F.replace(spelled, F.lit(f" {variant} "), F.lit(f" {form} "))
    spelled = F.trim(spelled)
    return spelled if longest is None else F.when(F.length(plain) <= 2 * longest, spelled)


def _one_line(plain: Column) -> Column:
    return F.regexp_replace(plain, r" *\n[ \n]*", " ")


def canonical(text: Column) -> Column:
    """Canonical form of a whole text."""
    return _spelled(_one_line(_plain(text)))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]], digests: list[tuple[str, str, int]]) -> tuple[DataFrame, int]:
    """``(digest, license)`` of known texts and digests, and the length of the longest canonical form."""
    forms = spark.createDataFrame(texts, "license string, text string").select("license", canonical(F.col("text")).alias("form"))
    known = (forms.select("license", F.sha2("form", 256).alias("digest"), F.length("form").alias("length"))
             .union(spark.createDataFrame(digests, "license string, digest string, length int")))
    longest = known.agg(F.max("length")).first()[0] or 0
    return known.groupBy("digest").agg(F.min("license").alias("license")), longest


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] = LICENSE_TEXTS + LICENSE_NOTICES,
                  id_column: str = "doc_id", text_column: str = "text",
                  known_long: list[tuple[str, str, int]] = LICENSE_DIGESTS) -> DataFrame:
    """``(id, license, notices)`` for every row.

    ``license`` names the licence that the whole text is, if any; ``notices``
    lists (line number from 1, licence) for lines that are one.  Null and
    empty texts match nothing.  Each row is judged by itself, also where its id is null or repeated.
    """
    digests, longest = known_digests(docs.sparkSession, known, known_long)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), _plain(F.col(text_column).cast("string")).alias("plain"))
    units = rows.select("row", "id", F.posexplode(F.concat(F.array(_one_line(F.col("plain"))), F.coalesce(F.split("plain", "\n"), F.array().cast("array<string>"))))
                        .alias("line", "unit"))
    notice = F.when((F.col("line") > 0) & F.col("license").isNotNull(), F.struct("line", "license"))
    # the known texts come from a list on the driver, so their digests are few enough for every task
    found = (units.withColumn("digest", F.sha2(_spelled(F.col("unit"), longest), 256)).join(F.broadcast(digests), "digest", "left")
             .where("line = 0 OR license IS NOT NULL"))
    return (found.groupBy("row").agg(F.max(F.when(F.col("line") == 0, F.col("id"))).alias(id_column),
                                     F.min(F.when(F.col("line") == 0, F.col("license"))).alias("license"),
                                     F.array_sort(F.collect_set(notice)).alias("notices"))
            .drop("row"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences and licence notices in every row of ``documents``."""
    return scan_licenses(read_table(spark, base, "documents"))
