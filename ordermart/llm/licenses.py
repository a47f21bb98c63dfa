"""License detection by hashing canonicalized text.

Texts are canonicalized following the SPDX matching guidelines, hashed, and joined to the digests
of known licenses. Matching is on entire texts, never on keywords. Each paragraph and line is also
looked up separately to detect licenses embedded in longer documents.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.frames import broadcast_if_small, row_id
from ordermart.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LONG_TEXT_DIGESTS,
    list_license_texts,
)
from ordermart.session import configure, materialize

# Ordered from widest to narrowest; the widest match determines the document's license.
SCOPES = ("text", "paragraph", "line")

# Equivalent spellings per the SPDX guidelines, lowercased with spaces and punctuation removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line (up to "all rights reserved") or list numbering, after any comment prefix.
LINE_NOISE = (
    r"\n[^\p{L}\p{N}\n(©]*+(?:"
    r"(?:copyright[ :]*+(?:\(c\)|[©\d<\[{]|[^\n]{0,60}?\d{4})|©|\(c\) *+\d{4})"
    r"[^\n]*?(?=all rights reserved|\n|\z)"
    r"|\(?(?:\d{1,2}|[a-h])[.)] )"
)
RIGHTS_RESERVED_TEXT = "allrightsreserved"

# Prefix and suffix around the copyright holder's name, which varies between copies of a license.
HOLDER_DELIMITERS = (
    ("neitherthename", "maybeusedtoendorse"),
    ("softwareisprovidedby", "asisandany"),
    ("innoeventshall", "beliablefor"),
)
HOLDER_PATTERN = ".{1,120}?"

# Minimum number of alphanumeric characters for a paragraph to identify a known license.
MIN_PARAGRAPH_CHARS = 100


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licenses and one-line notices as rows of `license` with `text` or `digest`."""
    rows = [(license_id, text, None) for license_id, text in list_license_texts()]
    rows += [
        (license_id, None, digest) for digest, license_id in LONG_TEXT_DIGESTS.items()
    ]
    schema = pa.schema(dict.fromkeys(("license", "text", "digest"), pa.string()))
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema=schema))


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one UTF-8 file per license into the `builtin_catalogue` schema.

    The license identifier is the file name without `.txt`, as in the published SPDX list.
    """
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return spark.read.text(path, wholetext=True).select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("license"),
        F.col("value").alias("text"),
        F.lit(None).cast("string").alias("digest"),
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's `doc_id`, `digest`, `license`, match `scope` and all `licenses`.

    `digest` is the SHA-256 of the full canonical text. `license` comes from the widest match,
    with any license grant ranked above a bare "all rights reserved" and ties broken by name. It is
    null if nothing matches. `catalogue` has `license` and `text` columns, and may provide a `digest`
    instead of a text. Texts that it maps to multiple licenses are ambiguous and are ignored.

    Null text is treated as empty and matches nothing. Texts are never truncated. Rows that share a
    `doc_id` are merged into one document with all of their matches and the minimum digest; rows
    with a null id are keyed by their text. Other columns are ignored. Document text is not shuffled.
    """
    spark = configure(docs.sparkSession)
    known_digests = materialize(
        _unambiguous_digests(
            builtin_catalogue(spark) if catalogue is None else catalogue
        )
    )
    segments = _hash_segments(docs.select(row_id().alias("row_id"), "doc_id", "text"))
    joined = segments.join(broadcast_if_small(known_digests), "digest", "left")
    is_match = F.col("license").isNotNull()
    is_full_text = F.col("scope") == 0
    is_rights_reserved = (F.col("license") == ALL_RIGHTS_RESERVED).alias("reserved")
    return (
        joined.where(is_match | is_full_text)
        .groupBy("row_id", "doc_id")
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.min(
                F.when(is_match, F.struct(is_rights_reserved, "scope", "license"))
            ).alias("best"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .select(
            "doc_id",
            "digest",
            "best.license",
            F.get(F.lit(list(SCOPES)), F.col("best.scope")).alias("scope"),
            "licenses",
        )
    )


def canonicalize_lines(text: Column) -> Column:
    """Lowercase text, strip copyright lines, normalize spelling and keep only alphanumerics and newlines."""
    lowercased = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    normalized = F.regexp_replace(
        F.regexp_replace(lowercased, LINE_NOISE, "\n"), r"[^\p{L}\p{N}&\n]+", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return normalized


def _unambiguous_digests(catalogue: DataFrame) -> DataFrame:
    """Return the digests of full texts and long paragraphs that map to exactly one license."""
    is_long_paragraph = (F.col("scope") == 1) & (
        F.col("n_chars") >= MIN_PARAGRAPH_CHARS
    )
    segments = _hash_segments(catalogue.select("license", "text").dropna())
    candidates = segments.where(
        (F.col("n_chars") > 0) & ((F.col("scope") == 0) | is_long_paragraph)
    )
    precomputed_digest = (
        F.col("digest") if "digest" in catalogue.columns else F.lit(None)
    )
    return (
        candidates.select("license", "digest")
        .union(catalogue.select("license", precomputed_digest.cast("string")).dropna())
        .groupBy("digest")
        .agg(F.min("license").alias("license"), F.max("license").alias("last"))
        .where(F.col("license") == F.col("last"))
        .select("digest", "license")
    )


def _hash_segments(df: DataFrame) -> DataFrame:
    """Explode `text` into full-text, paragraph and line digests, ignoring copyright holder names."""
    other_cols = [name for name in df.columns if name != "text"]
    lines, body = F.col("lines"), F.col("body")
    # When other text is present, treat "all rights reserved" as part of the copyright line.
    without_rights_reserved = F.btrim(
        F.replace(lines, F.lit(f"\n{RIGHTS_RESERVED_TEXT}")), F.lit("\n")
    )
    full_text = F.when(body == "", lines).otherwise(body)
    segments_by_scope = F.array(
        F.array(full_text), F.split(body, "\n\n"), F.split(lines, "\n")
    )
    segment = F.replace(F.col("unit"), F.lit("\n"))
    for prefix, suffix in HOLDER_DELIMITERS:
        segment = F.regexp_replace(
            segment, prefix + HOLDER_PATTERN + suffix, prefix + suffix
        )
    return (
        df.select(*other_cols, canonicalize_lines(F.col("text")).alias("lines"))
        .withColumn("body", without_rights_reserved)
        .select(*other_cols, F.posexplode(segments_by_scope).alias("scope", "units"))
        .select(*other_cols, "scope", F.explode("units").alias("unit"))
        .withColumns({"digest": F.sha2(segment, 256), "n_chars": F.length(segment)})
        .drop("unit")
    )
