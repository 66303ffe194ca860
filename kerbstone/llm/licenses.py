"""Detect licenses by the Dice coefficient of word bigrams, using only Spark built-in functions.

A license notice is usually a small part of its document, so templates are compared with each
sentence, line and paragraph as well as the full text. For sets of sizes a and b, the coefficient is
at most 2 min(a, b) / (a + b). This bound prunes most templates, and all of them for most long
passages.

A single word can reverse a notice's meaning while barely changing the coefficient. A permissive or
public-domain match is therefore marked `uncertain` if its passage contains a hedge word (a negation
or restriction) that the template does not.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.license_templates import ALL_RIGHTS_RESERVED, LICENSES, License

THRESHOLD = 0.8

# Size limit for the serialized templates, since they are broadcast.
TEMPLATE_BYTES = 8 << 20

# A sentence ends before a capital letter or a numbered item, skipping any comment markers.
SENTENCE_END = r"[.!?:]\s[^\p{L}\p{N}]{0,80}+(?=\p{Lu}|\d{1,2}[.)]\s)"
# Atomic groups prevent CRLF from matching as two breaks. Any line without words ends a paragraph.
LINE_END = r"(?>\R)"
PARAGRAPH_END = r"(?>\R)[^\p{L}\p{N}\v]*+(?>\R)"

# A line break may or may not end a sentence, so the text is split both ways.
BREAKS = (
    f"{SENTENCE_END}|{LINE_END}",
    f"{SENTENCE_END}|{PARAGRAPH_END}",
    LINE_END,
    PARAGRAPH_END,
)

# Sentences that mention licenses or rights are also matched clause by clause.
ABOUT_RIGHTS = r"(?i)licen[cs]|rights\s"
CLAUSE_END = r"[,;()|]|\s[-–—]+\s"

SPELLINGS = {
    "licenc": "licens",
    "non-commercial": "noncommercial",
    "share alike": "sharealike",
    "noderivs": "noderivatives",
    "no derivative works": "noderivatives",
}

# Words that negate or restrict a grant; "t" is the token left by contractions such as "isn't".
HEDGES = """
    not no never t cannot except unless only formerly previously revoked
    noncommercial nc noderivatives nd sharealike sa proprietary
""".split()
FREE_KINDS = ("permissive", "public-domain")
UNCERTAIN = "uncertain"


def find_license_matches(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `license`, `kind`, `dice` and `shared_bigrams` for each matching passage.

    Only the best template is kept per passage, ranked by Dice coefficient, then shared bigrams,
    then license name. Case, punctuation, whitespace and the variants in `SPELLINGS` are normalized.
    Passages with fewer than two words, including null or empty texts, never match. Duplicate
    passages under the same ID count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie within (0, 1]")
    templates = _build_templates(docs.sparkSession, licenses)
    max_template_size = templates.agg(F.max("template_size")).first()[0] or 0
    size = F.col("size")
    template_size = F.col("template_size")
    passage_bigrams = (
        _extract_passages(docs)
        .withColumn("passage", F.xxhash64("text", "around"))
        .select("doc_id", "passage", "around", F.inline(_bigram_set("text")))
        .filter(
            _dice_coefficient(F.lit(max_template_size), size + max_template_size)
            >= threshold
        )
        .selectExpr("doc_id", "passage", "size", "hedges | around AS hedges", "bigrams")
        .withColumn("bigram", F.explode("bigrams"))
    )
    template_index = templates.select("*", F.explode("bigrams").alias("bigram")).drop(
        "bigrams"
    )
    is_hedged = F.col("kind").isin(*FREE_KINDS) & F.expr(
        "hedges & ~template_hedges <> 0"
    )
    match = F.struct("license", "kind", "dice", "shared_bigrams")
    return (
        passage_bigrams.join(F.broadcast(template_index), "bigram")
        .filter(
            _dice_coefficient(F.least(size, template_size), size + template_size)
            >= threshold
        )
        .withColumn("kind", F.when(is_hedged, UNCERTAIN).otherwise(F.col("kind")))
        .groupBy(
            "doc_id", "passage", "size", "template", "template_size", "license", "kind"
        )
        .agg(F.count_distinct("bigram").alias("shared_bigrams"))
        .withColumn(
            "dice", _dice_coefficient(F.col("shared_bigrams"), size + template_size)
        )
        .filter(F.col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(
            F.min_by(match, _best_match_sort_key("dice", "shared_bigrams")).alias(
                "match"
            )
        )
        .select("doc_id", "match.*")
    )


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the best match (`license`, `kind`, `dice`) and all matched `licenses` per `doc_id`.

    The best match has the most shared bigrams, so a license's own terms outrank short notices and
    clauses it shares with other licenses. If nothing matches, the best-match columns are null and
    `licenses` is empty. A permissive or public-domain license is marked `uncertain` if the document
    also has a hedged match, or a restricted license other than the boilerplate "all rights
    reserved". Rows with the same ID, including a null ID, are treated as one document. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    doc_ids = docs.select("doc_id")
    sort_key = F.when(F.col("dice") > 0, _best_match_sort_key("shared_bigrams", "dice"))
    best_match = F.min_by(F.struct("license", "kind", "dice"), sort_key)
    is_conflicting = F.col("kind").isin(UNCERTAIN, "restricted") & (
        F.col("license") != ALL_RIGHTS_RESERVED.name
    )
    is_uncertain = F.col("best.kind").isin(*FREE_KINDS) & F.col("doubted")
    kind = F.when(is_uncertain, UNCERTAIN).otherwise(F.col("best.kind")).alias("kind")
    return (
        find_license_matches(docs, licenses, threshold)
        .unionByName(doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            best_match.alias("best"),
            F.bool_or(is_conflicting).alias("doubted"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .select("doc_id", "best.license", kind, "best.dice", "licenses")
    )


def _extract_passages(docs: DataFrame) -> DataFrame:
    """Split each `text` into passages. For a clause, `around` is its sentence's hedge bitmask."""
    passages = F.concat(
        *(F.split("text", pattern) for pattern in BREAKS), F.array("text")
    )
    sentences = F.when(F.col("text").rlike(ABOUT_RIGHTS), F.split("text", BREAKS[0]))
    clauses = (
        docs.select("doc_id", F.explode(sentences).alias("sentence"))
        .filter(F.col("sentence").rlike(ABOUT_RIGHTS))
        .select("doc_id", F.inline(_bigram_set("sentence")), "sentence")
        .select(
            "doc_id", F.explode(F.split("sentence", CLAUSE_END)).alias("text"), "hedges"
        )
    )
    return (
        docs.select(
            "doc_id", F.explode(F.array_distinct(passages)).alias("text"), F.lit(0)
        )
        .union(clauses)
        .toDF("doc_id", "text", "around")
    )


def _build_templates(spark: SparkSession, licenses: Sequence[License]) -> DataFrame:
    templates_json = json.dumps(
        [
            {"license": license_def.name, "kind": license_def.kind, "text": text}
            for license_def in licenses
            for text in license_def.templates
        ]
    )
    if len(templates_json) > TEMPLATE_BYTES:
        raise ValueError(f"the templates take more than {TEMPLATE_BYTES} bytes")
    rows = F.from_json(
        F.lit(templates_json), "array<struct<license string, kind string, text string>>"
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(rows))
        .select(
            "license",
            "kind",
            F.xxhash64("text").alias("template"),
            F.inline(_bigram_set("text")),
        )
        .withColumnsRenamed({"size": "template_size", "hedges": "template_hedges"})
    )


def _bigram_set(text: str) -> Column:
    """Return the normalized text's distinct `bigrams`, `size` and `hedges` as a one-struct array.

    Bigrams are hashed and `hedges` is a bitmask. Unpacking the array blocks predicate pushdown,
    which would otherwise re-evaluate this expression in downstream filters.
    """
    normalized = F.lower(text)
    for variant, canonical in SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)

    def set_hedge_bit(mask: Column, word: Column) -> Column:
        return mask + F.pow(2, F.array_position(F.lit(HEDGES), word)).cast("int")

    def extract_features(words: Column) -> Column:
        num_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
        slices = F.slice(words, 1, num_bigrams), F.slice(words, 2, num_bigrams)
        bigrams = F.array_distinct(
            F.zip_with(*slices, lambda left, right: F.xxhash64(left, right))
        )
        hedge_mask = F.aggregate(
            F.array_intersect(words, F.lit(HEDGES)), F.lit(0), set_hedge_bit
        )
        return F.struct(bigrams.alias("bigrams"), hedge_mask.alias("hedges"))

    return F.transform(
        F.transform(F.array(words), extract_features),
        lambda features: features.withField("size", F.size(features["bigrams"])),
    )


def _dice_coefficient(intersection_size: Column, total_size: Column) -> Column:
    return F.try_divide(2 * intersection_size, total_size)


def _best_match_sort_key(*metrics: str) -> Column:
    return F.struct(*(-F.col(metric) for metric in metrics), "license")
