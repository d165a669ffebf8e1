"""Recognising licences by the digest of their canonical text. Only SQL functions run.

The canonical form follows the SPDX matching guidelines: case, white space, punctuation, copyright
lines and the choice between equivalent spellings make no difference. Any other change of wording does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import WorkTable, materialize

# Word stems that licences spell in two ways, and the spelling that stands for both.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# A line that claims copyright, as against one that happens to begin with that word in mid-sentence.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*?(copyright[ \t:]*(\(c\)|©|\d|[<\[{])|©|\(c\)[ \t]*\d{4}).*"
)
_CLAUSE_NUMBER = r"(?m)^[^\p{L}\p{N}\n]*+\d{1,2}[.)][ \t]"


def _canonical_lines(text: Column) -> Column:
    """A text with nothing left of each line but its letters and digits, in their canonical spelling."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\r\n?", "\n")
    text = F.regexp_replace(text, f"{_COPYRIGHT_LINE}|{_CLAUSE_NUMBER}", "")
    text = F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _join_canonical_lines(lines: Column) -> Column:
    """Canonical lines joined, less the reservation of rights that often ends the copyright lines above a licence."""
    joined = F.replace(
        F.replace(lines, F.lit("\n")), F.lit("copyrightowner"), F.lit("copyrightholder")
    )
    return F.regexp_replace(joined, "allrightsreserved(?=.)", "")


def canonical_digest(text: Column) -> Column:
    """The SHA-256, in hexadecimal, of an entire text's canonical form."""
    return F.sha2(_join_canonical_lines(_canonical_lines(text)), 256)


def license_digests(known: DataFrame) -> DataFrame:
    """Each ``digest`` in a table of ``license`` and ``text``, with its ``license``; the first by name if several.

    Rows without a name, or with nothing but copyright lines and punctuation, are ignored.
    """
    usable = known.where(
        F.col("license").isNotNull() & _canonical_lines(F.col("text")).rlike(r"[^\n]")
    )
    return usable.groupBy(canonical_digest(F.col("text")).alias("digest")).agg(
        F.min("license").alias("license")
    )


def scan_licenses(
    docs: DataFrame, known: DataFrame, *, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Look up every entire ``text``, and each of its lines, among the ``known`` licence texts and notices.

    One row per document: ``doc_id``; ``digest`` of its canonical text; ``whole_text_license``, the
    licence that the entire text is, else null; ``licenses``, the sorted names of all that were
    found; and ``notice_lines``, the numbers from 1 of the lines that are a known text by themselves.

    A null or empty text has the digest of nothing and no licence. Rows that agree in id and
    canonical text give one row, a null id being an id like any other. Other columns are ignored,
    and an empty table gives an empty result. No text is shuffled. The known digests are broadcast if
    they take at most ``broadcast_bytes``; beyond that the join shuffles digests and salts the common ones.
    """
    # A generator keeps the optimizer from repeating the normalisation for each use of its result.
    canonical = docs.select(
        "doc_id", F.explode(F.array(_canonical_lines(F.col("text")))).alias("lines")
    )
    passages = F.concat(
        F.array(_join_canonical_lines(F.col("lines"))), F.split("lines", "\n")
    )
    digests = canonical.select(
        "doc_id",
        F.transform(passages, lambda passage: F.sha2(passage, 256)).alias("digests"),
    )
    lookups = digests.select(
        "doc_id",
        F.col("digests")[0].alias("text_digest"),
        F.posexplode_outer("digests").alias("line", "digest"),
    )
    catalogue = WorkTable(
        license_digests(known),
        bytes="coalesce(sum(octet_length(digest || license)), 0)",
    )
    if catalogue.measured["bytes"] <= broadcast_bytes:
        found = lookups.join(catalogue.rows.hint("broadcast"), "digest", "left")
    else:
        found = lookup_join(materialize(lookups), catalogue.rows, ["digest"], "left")
    return (
        found.where("line = 0 OR license IS NOT NULL")
        .groupBy("doc_id", F.col("text_digest").alias("digest"))
        .agg(
            F.expr("max(license) FILTER (WHERE line = 0) AS whole_text_license"),
            F.expr("array_sort(collect_set(license)) AS licenses"),
            F.expr(
                "array_sort(collect_set(line) FILTER (WHERE line > 0)) AS notice_lines"
            ),
        )
    )
