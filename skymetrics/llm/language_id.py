"""Language identification that weighs a text against what is declared about it.

For each document four kinds of evidence are multiplied (added as logarithms):

* the likelihood of its text under letter-sequence models, one per language;
* the language its markup declares;
* the language its address suggests (country suffix or path segment);
* the prior of its host: the mix of languages on the host, smoothed towards
  the mix of its parent domain, and that towards the mix of the whole corpus.
  The mixes are sums of text posteriors over all documents.

Long texts don't outvote everything else without limit: a text counts as at
most ``MOST_EVIDENCE`` letter sequences (three bytes with a letter).  A
document that has none, or no language of probability ``LEAST_PROBABILITY``,
is rejected.

Every language that labels any row exists; labels count by their first part, so ``en-US`` is ``en``.  Its model is fitted on an even
share of about ``SAMPLE_ROWS`` rows (those with the smallest hashes), or on all
it has; everything else covers all rows.  Text that fits no model is more likely
under a flat mixture of all, which stands for unknown languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.llm.html_text import extract_pages
from skymetrics.llm.memory import releasing
from skymetrics.llm.url_filter import host_of
from skymetrics.llm.wordhash import TextBlock, text_blocks
from skymetrics.session import new_work_dir
from skymetrics.sources.tables import read_table

SAMPLE_ROWS = 4_000
MOST_EVIDENCE = 200
LEAST_PROBABILITY = 0.6
# How often a declared or suggested language is the text's own.
DECLARED_RELIABILITY = 0.9
ADDRESS_RELIABILITY = 0.7
# A host's (or domain's) own mix outweighs its parent's from so many documents on.
SMOOTHING = 20.0

SUFFIX_LANGUAGES = {"uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "de": "de", "at": "de", "fr": "fr", "es": "es",
                    "mx": "es", "ar": "es", "cl": "es", "co": "es", "pe": "es", "it": "it", "pt": "pt", "br": "pt", "nl": "nl",
                    "pl": "pl", "se": "sv", "dk": "da", "no": "no", "fi": "fi", "cz": "cs", "ru": "ru", "jp": "ja", "kr": "ko",
                    "cn": "zh", "tr": "tr", "gr": "el", "hu": "hu", "ro": "ro", "ua": "uk"}

# Share of documents that are expected to be in none of the languages.
UNKNOWN_SHARE = 0.01

_BITS = 16
# Letters in lower case and bytes beyond ASCII stay; all else is a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _sequences(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Codes of three-byte sequences with a letter, and the index of each row's first (rows + 1 values)."""
    data = _LETTERS[block.data].astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32), np.zeros(block.rows + 1, np.int64)
    joined = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    good = joined != 0x202020
    for cut in (1, 2):  # none goes on into the next row
        edge = block.offsets - cut
        good[edge[(edge >= 0) & (edge < len(good))]] = False
    at = np.flatnonzero(good)
    return (joined[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS), np.searchsorted(at, block.offsets)


@dataclass
class TextModel:
    """Log-probabilities of letter sequences (rows) in each language (columns), the last column being unknown languages."""

    languages: list[str]
    weights: np.ndarray

    def log_likelihoods(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Per row: the weighted log-likelihood under each language and as an unknown one, and the number of sequences."""
        codes, first = _sequences(block)
        counts = np.diff(first)
        out = np.zeros((block.rows, self.weights.shape[1]))
        for k in range(self.weights.shape[1]):
            sums = np.concatenate(([0.0], np.cumsum(self.weights[codes, k], dtype=np.float64)))
            out[:, k] = sums[first[1:]] - sums[first[:-1]]
        return out * (np.minimum(counts, MOST_EVIDENCE) / np.maximum(counts, 1))[:, None], counts


def primary_language(label: Column) -> Column:
    """The language of a label such as ``en-US`` or ``EN``: its first part in lower case; null if that is empty."""
    first = F.lower(F.trim(F.regexp_extract(label.cast("string"), r"^([^-_]*)", 1)))
    return F.when(first != "", first)


def fit_text_model(docs: DataFrame, label: str = "lang", id_column: str = "doc_id", text_column: str = "text",
                   rows: int = SAMPLE_ROWS) -> TextModel:
    """Count letter sequences per language in samples of its labelled documents (whole texts)."""
    labelled = (docs.where(primary_language(F.col(label)).isNotNull() & F.col(text_column).isNotNull())
                .select(primary_language(F.col(label)).alias("label"), F.col(text_column).cast("string").alias("text"),
                        F.xxhash64(id_column, text_column).alias("hash")))
    found = labelled.groupBy("label").agg(F.count("*").alias("rows"), F.min("hash").alias("least")).collect()
    # hashes are spread evenly, so a share of their range holds that share of the rows; the least one is always in
    share = rows / max(len(found), 1)
    limits = [(r["label"], max(r["least"], int(min(share / r["rows"], 1.0) * (2**64 - 2**12)) - 2**63 if share < r["rows"] else 2**63 - 1))
              for r in found]
    limit = F.broadcast(docs.sparkSession.createDataFrame(limits, "label string, last long"))
    sample = labelled.join(limit, "label").where("hash <= last").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1), block_bytes=1):
                codes, _ = _sequences(block)
                own = found.setdefault(labels[block.first], np.zeros(1 << _BITS, np.int64))
                own += np.bincount(codes, minlength=1 << _BITS)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.list_(pa.int64()))],
                                         ["language", "counts"])

    counts: dict[str, np.ndarray] = {}
    for row in sample.coalesce(8).mapInArrow(releasing(count), "language string, counts array<long>").toLocalIterator():
        counts[row["language"]] = counts.get(row["language"], 0) + np.array(row["counts"])
    languages = sorted(counts)
    table = np.stack([counts[name] for name in languages], axis=1) if languages else np.ones((1 << _BITS, 0))
    # a sequence that a language lacks is equally rare in all, however large their samples are
    shares = table / np.maximum(table.sum(axis=0), 1)
    unknown = (shares.mean(axis=1, keepdims=True) if languages else 0) * 0.5 + np.full((len(table), 1), 0.5 / len(table))
    return TextModel(languages, np.log(np.hstack([0.99 * shares + 0.01 / len(table), unknown])).astype(np.float32))


def declared_language(html: Column) -> Column:
    """Primary language of a page's ``lang`` attribute; null if none."""
    found = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    return F.when(found != "", found)


def address_language(url: Column) -> Column:
    """Language suggested by a two-letter path segment or the host's country suffix; null if none."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#:]+)", 1))
    segment = F.regexp_extract(url, r"//[^/?#]+/([a-z]{2})(?:[/?#]|$)", 1)
    suffix = F.try_element_at(F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair)),
                              F.element_at(F.split(host, r"\."), -1))
    return F.when(segment.isin(sorted(set(SUFFIX_LANGUAGES.values()))), segment).otherwise(suffix)


def parent_domain(host: Column) -> Column:
    """The last two labels of a host; hosts without a dot have no parent but the whole corpus."""
    return F.when(F.contains(host, F.lit(".")), F.substring_index(host, ".", -2)).otherwise("")


def _hints(hint: Column, languages: list[str], reliability: float) -> Column:
    """Log-likelihood of a declared language under each language; nothing for unknown ones."""
    miss = float(np.log((1 - reliability) / max(len(languages) - 1, 1)))
    return F.array(*(F.when(hint == name, float(np.log(reliability))).when(hint.isin(languages), miss).otherwise(0.0)
                     for name in languages)).cast("array<double>")


def _normalised(logs: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    top = F.array_max(logs)
    weights = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return F.transform(weights, lambda x: x / total)


def _smoothed(counts: Column, parent: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, parent, lambda own, above: (own + SMOOTHING * above) / (total + SMOOTHING))


def host_priors(scored: DataFrame, languages: list[str]) -> DataFrame:
    """``(host, prior)`` from text posteriors, smoothed host by domain by corpus."""
    def mix(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*(F.sum(F.col("counts")[k]) for k in range(len(languages)))).alias("counts"))

    hosts = mix(scored.where("sequences > 0").select(F.coalesce("host", F.lit("")).alias("host"), _normalised(F.concat("text_score", F.array("unknown"))).alias("counts")), "host")
    hosts = hosts.withColumn("domain", parent_domain(F.col("host")))
    domains = mix(hosts, "domain")
    corpus = [count or 0.0 for count in mix(domains).first()["counts"]]  # one number per language
    shares = [(count + SMOOTHING / len(languages)) / (sum(corpus) + SMOOTHING) for count in corpus]
    domains = domains.select("domain", _smoothed(F.col("counts"), F.array(*map(F.lit, shares))).alias("above"))
    return hosts.join(domains, "domain").select("host", _smoothed(F.col("counts"), F.col("above")).alias("prior"))


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """``(id, language, probability, text_language, kept)`` from ``(id, text, declared, suggested, host)``.

    Null hints and hosts carry no evidence.  Documents without letter sequences
    have a null language; in an unknown language, they have the likeliest known
    one with a low probability.  Repeated rows are judged alike, each counting for its host.
    """
    languages, spark = model.languages, rows.sparkSession
    kind = rows.schema["id"].dataType.simpleString()
    if not languages:
        return rows.select("id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("string").alias("text_language"), F.lit(False).alias("kept"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.log_likelihoods(block) for block in text_blocks(batch.column(4))]
            scores = np.concatenate([f[0] for f in found] or [np.empty((0, len(languages) + 1))])
            scores, unknown = scores[:, :-1], scores[:, -1] + np.log(UNKNOWN_SHARE)
            counts = np.concatenate([f[1] for f in found] or [np.empty(0, np.int64)])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1) * len(languages), pa.int32()), pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], lists, pa.array(unknown), pa.array(counts, pa.int64())],
                                             ["id", "declared", "suggested", "host", "text_score", "unknown", "sequences"])

    work = new_work_dir(spark, "language_id")
    (rows.select("id", *(F.col(c).cast("string") for c in ("declared", "suggested", "host", "text")))
     .mapInArrow(releasing(score), f"id {kind}, declared string, suggested string, host string, text_score array<double>, unknown double, sequences long")
     .write.parquet(f"{work}/scores"))
    scored = spark.read.parquet(f"{work}/scores")
    # written, so that its size is known and decides how it is joined
    host_priors(scored, languages).write.parquet(f"{work}/priors")
    priors = spark.read.parquet(f"{work}/priors").withColumnRenamed("host", "_host")
    joined = scored.join(priors, F.coalesce("host", F.lit("")) == F.col("_host"), "left")
    evidence = F.col("text_score")
    for more in (_hints(primary_language(F.col("declared")), languages, DECLARED_RELIABILITY), _hints(primary_language(F.col("suggested")), languages, ADDRESS_RELIABILITY),
                 F.transform("prior", lambda p: F.log(p))):
        evidence = F.zip_with(evidence, F.coalesce(more, F.array_repeat(F.lit(0.0), len(languages))), lambda a, b: a + b)
    names = F.array(*(F.lit(name) for name in languages))

    def likeliest(values: Column) -> Column:
        return F.when(F.col("sequences") > 0, F.element_at(names, F.array_position(values, F.array_max(values)).cast("int")))

    all_known = F.slice(_normalised(F.concat(evidence, F.array("unknown"))), 1, len(languages))
    probabilities = joined.select("id", "text_score", "sequences", all_known.alias("all"))
    return (probabilities.select("id", likeliest(F.col("all")).alias("language"),
                                 F.when(F.col("sequences") > 0, F.array_max("all")).alias("probability"),
                                 likeliest(F.col("text_score")).alias("text_language"))
            .withColumn("kept", F.coalesce(F.col("probability") >= LEAST_PROBABILITY, F.lit(False))))


def identify_documents(docs: DataFrame, model: TextModel | None = None) -> DataFrame:
    """Languages of a table in the layout of ``documents``: ``lang`` is declared, ``source`` is the host."""
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                       F.lit(None).cast("string").alias("suggested"), F.col("source").alias("host"))
    return identify(rows, model or fit_text_model(docs)).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every row of ``documents``, and whether it is kept."""
    return identify_documents(read_table(spark, base, "documents"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of the article of every row of ``pages``, by its text, markup, address and host.

    The text models are those of ``documents``, whose languages are labelled.
    """
    pages = read_table(spark, base, "pages")
    hints = pages.select("page_id", declared_language(F.col("html")).alias("declared"), address_language(F.col("url")).alias("suggested"),
                         host_of(F.col("url")).alias("host"))
    rows = extract_pages(pages).select(F.col("page_id").alias("id"), "text").join(hints.withColumnRenamed("page_id", "id"), "id")
    return identify(rows, fit_text_model(read_table(spark, base, "documents"))).withColumnRenamed("id", "page_id")
