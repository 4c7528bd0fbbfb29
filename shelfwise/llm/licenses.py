"""Licence detection by digest of the normalized text, using only built-in Spark functions.

Text is normalized to its legally significant wording, loosely following the SPDX matching
guidelines, and its SHA-256 digest is joined to the digests of known texts. Both the full document
and each individual line are looked up, since notices in prose appear on their own line. Matching is
exact: a single added word, such as "not", prevents a match.
"""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.license_texts import FULL_TEXT_DIGESTS, get_known_license_texts
from shelfwise.sources.scratch import store

# Spelling variants mapped to their canonical form. Replacements are applied in order.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
# The third BSD clause names the copyright holder, which varies by project.
_REWRITES = {
    **EQUIVALENT_SPELLINGS,
    r"neither the name of (?:\S+ ){1,12}?nor": "neither holder nor",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}\n\r©(]*+"
# Matching "copyright" alone is not enough: a wrapped line of the licence body may start with it.
_HOLDER_OR_YEAR = r"\(c\)|©|\d{4}|[\[<]|the\h.*\hauthors|.*\hother contributors"
_COPYRIGHT = rf"(?:copyright:?\h*+(?:{_HOLDER_OR_YEAR})|\(c\)\h*+\d{{4}}|©).*+"
_LIST_MARKER = r"(?:\d{1,2}[.)]|\(?[a-z]\))(?=\h)"
_RESERVATION_BEFORE_TERMS = r"all rights reserved\.?(?=\h*+\R[^\p{L}]*+\p{L})"
_IGNORED = f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER}|{_RESERVATION_BEFORE_TERMS})"


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match ``documents`` (doc_id, text) against ``catalogue`` (license, text) or the built-in one.

    Returns one row per document with the ``digest`` of its canonical text, all matched ``licenses``
    in alphabetical order, ``is_license_text`` (whether the full text matched) and the primary
    ``license``: the full-text match, else the first notice, else null. Null text is treated as
    empty and matches nothing, duplicate rows are collapsed, and other columns are ignored.

    Only digests are shuffled. The catalogue is broadcast if Spark estimates it is small enough.
    """
    spark = documents.sparkSession
    known_digests = (
        load_built_in_digests(spark)
        if catalogue is None
        else compute_license_digests(catalogue)
    )
    text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    segments = documents.select(
        "doc_id",
        F.xxhash64(text).alias("version"),
        F.posexplode(F.concat(F.array(text), F.split(text, "\n"))).alias(
            "line", "text"
        ),
    )
    is_full_text = F.col("line") == 0
    line_match = F.when(F.col("license").isNotNull(), F.struct("line", "license"))
    return (
        with_canonical_digest(segments)
        .join(known_digests, "digest", "left")
        .filter(is_full_text | F.col("license").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            F.min(line_match)["license"].alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.bool_or(is_full_text & F.col("license").isNotNull()).alias(
                "is_license_text"
            ),
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        )
        .drop("version")
    )


def with_canonical_digest(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``digest``, computed after normalizing case and spelling.

    Copyright lines, list markers, punctuation, comment markers and line breaks are ignored.
    """
    stripped = F.regexp_replace(F.lower("text"), _IGNORED, "")
    padded = F.concat(
        F.lit(" "), F.replace(stripped, F.lit("&"), F.lit(" and ")), F.lit(" ")
    )
    normalized_df = df.withColumn(
        "text", F.regexp_replace(padded, r"[^\p{L}\p{N}]+", " ")
    )
    normalized_text = F.col("text")
    rewritten = reduce(
        lambda acc, rule: F.regexp_replace(acc, f" {rule[0]}(?= )", f" {rule[1]}"),
        _REWRITES.items(),
        normalized_text,
    )
    has_variant = normalized_text.rlike(f" (?:{'|'.join(_REWRITES)}) ")
    canonical = F.trim(F.when(has_variant, rewritten).otherwise(normalized_text))
    return normalized_df.withColumn("digest", F.sha2(canonical, 256)).drop("text")


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct (license, digest) rows, excluding texts that are empty once normalized."""
    digests = with_canonical_digest(catalogue.select("license", "text").dropna())
    return store(digests.distinct()).filter(F.col("digest") != F.sha2(F.lit(""), 256))


def load_built_in_digests(spark: SparkSession) -> DataFrame:
    """Return (license, digest) rows for the built-in catalogue and long licences' full texts."""
    precomputed = [
        (name, digest)
        for name, digests in FULL_TEXT_DIGESTS.items()
        for digest in digests
    ]
    return compute_license_digests(load_built_in_catalogue(spark)).unionByName(
        _pairs_to_dataframe(spark, precomputed, "digest")
    )


def load_built_in_catalogue(spark: SparkSession) -> DataFrame:
    return _pairs_to_dataframe(spark, get_known_license_texts(), "text")


def read_license_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of ``<identifier>.txt`` files, as published by SPDX."""
    identifier = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return (
        spark.read.text(directory, wholetext=True)
        .select(identifier, "value")
        .toDF("license", "text")
    )


def _pairs_to_dataframe(
    spark: SparkSession, pairs: list[tuple[str, str]], value_col: str
) -> DataFrame:
    rows_json = json.dumps(
        [{"license": name, value_col: value} for name, value in pairs]
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<license: string, {value_col}: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
