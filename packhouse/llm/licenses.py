"""Detect licenses by the digest of their canonical form. Uses no Python UDFs.

Matching ignores case, punctuation, whitespace, list numbering, copyright lines, equivalent spellings and the holder's
name in the BSD non-endorsement clause, broadly following the SPDX matching guidelines. Any other difference, such as
an added "not", prevents a match.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.llm.documents import broadcast_if_small, join_findings
from packhouse.llm.license_texts import FULL_TEXT_DIGESTS, iter_license_texts
from packhouse.llm.text import digest, sanitized_text
from packhouse.operators.joins import lookup_join
from packhouse.sources.scratch import Workspace, materialize

# Spelling variants. They are replaced after spaces and hyphens are stripped, so "sub-license" needs no entry.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a copyright symbol, year or placeholder, since a wrapped line of license text may also start with "copyright".
_COPYRIGHT = r"(?:copyright[ :]*+(?:\(c\)|[©<\[]|\d{4})|©|\(c\) *+\d{4}).*+(?:\W++all rights reserved\.?)?"
_LINE_PREFIX = r"[ \t#*/;-]*+"
# A number that continues the previous line's sentence (e.g. "section" followed by "7. This") is not a list marker.
_LIST_NUMBER = rf"(?<![a-z,]\r?\n){_LINE_PREFIX}\d{{1,2}}[.)] "
_IGNORED_AT_LINE_START = rf"(?m)^(?:{_LINE_PREFIX}(?i:{_COPYRIGHT})|{_LIST_NUMBER})"
_NAMED_HOLDER = "neitherthenameof.{1,80}?northenames"


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each complete text, paragraph and line against ``catalog`` (``license``, ``text``).

    Adds ``licenses``, the sorted names of all matches, and ``is_license_text``, which is true if the full text matches.
    In that case paragraph and line matches are ignored. Null texts and texts without letters or digits never match.
    Catalog rows with a null name are ignored, and a text listed under several names matches all of them. A row may
    supply the hex ``digest`` from ``license_digests`` instead of a text. ``catalog`` defaults to ``standard_catalog``.
    """
    catalog = standard_catalog(docs.sparkSession) if catalog is None else catalog
    text = sanitized_text()
    normalized = docs.select(
        digest(text).alias("key"), _normalize_lines(text).alias("lines")
    )
    segment_array = F.array_distinct(
        F.concat(F.array("lines"), F.split("lines", "\n\n"), F.split("lines", "\n"))
    )
    segments = normalized.select(
        "key", F.posexplode(segment_array).alias("unit", "lines")
    )
    with Workspace(docs.sparkSession) as workspace:
        catalog_digests = workspace.keep(license_digests(catalog))
        segment_digests = segments.select(
            "key", "unit", digest(_normalize_spelling(F.col("lines"))).alias("wording")
        )
        matches = lookup_join(
            segment_digests, broadcast_if_small(catalog_digests), "wording", "inner"
        ).groupBy("key")
        full_text_licenses = F.collect_set(F.when(F.col("unit") == 0, F.col("license")))
        is_license_text = F.size(full_text_licenses) > 0
        license_names = F.sort_array(
            F.when(is_license_text, full_text_licenses).otherwise(
                F.collect_set("license")
            )
        )
        findings = materialize(
            matches.agg(
                license_names.alias("licenses"),
                is_license_text.alias("is_license_text"),
            )
        )
    return join_findings(docs, digest(text), findings).withColumns(
        {
            "licenses": F.coalesce("licenses", F.array()),
            "is_license_text": F.coalesce("is_license_text", F.lit(False)),
        }
    )


def license_digests(catalog: DataFrame) -> DataFrame:
    """Return distinct (``license``, ``wording``) pairs, where ``wording`` is the digest of the canonical text."""
    computed = digest(F.nullif(canonicalize(sanitized_text()), F.lit("")))
    text_digest = (
        F.coalesce(computed, F.unhex("digest"))
        if "digest" in catalog.columns
        else computed
    )
    return catalog.select("license", text_digest.alias("wording")).dropna().distinct()


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog: texts of common short licenses, digests of long ones, and standard notices."""
    entries = [{"license": name, "text": text} for name, text in iter_license_texts()]
    entries += [
        {"license": name, "digest": hex_digest}
        for name, digests in FULL_TEXT_DIGESTS.items()
        for hex_digest in digests
    ]
    parsed = F.from_json(
        F.lit(json.dumps(entries)),
        "array<struct<license: string, text: string, digest: string>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def canonicalize(text: Column) -> Column:
    """Reduce a text to lowercase letters and digits, removing copyright lines and normalizing spelling."""
    return _normalize_spelling(_normalize_lines(text))


def _normalize_lines(text: Column) -> Column:
    """Normalize to lowercase letters, digits and newlines. Apply before splitting: copyright notices can span lines."""
    stripped = F.replace(
        F.regexp_replace(text, _IGNORED_AT_LINE_START, ""), F.lit("&"), F.lit("and")
    )
    return F.lower(F.regexp_replace(stripped, r"[^\p{L}\p{N}\n]+", ""))


def _normalize_spelling(lines: Column) -> Column:
    single_line = F.regexp_replace(
        F.replace(lines, F.lit("\n")), _NAMED_HOLDER, "neitherthenamenorthenames"
    )
    # Map final sigma to regular sigma, since how a capital sigma is lowercased depends on line breaks.
    replacements = [("ς", "σ"), *EQUIVALENT_SPELLINGS.items()]
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, single_line
    )
