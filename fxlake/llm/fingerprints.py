"""Merkle fingerprints of documents, in SQL functions only.

A text is a tree of sections (between empty lines), paragraphs (lines) and short pieces. The fingerprint begins with the
root: a digest of the sections' digests, which are digests of their paragraphs' digests. Equal roots mean equal texts. After the
root come short hashes of all pieces, grouped as in the tree, so that two fingerprints show how much of two texts
agrees and in which paragraphs they differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECTION, _PARAGRAPH, _PIECE = "/", ";", " "


def _pieces(paragraph: Column) -> Column:
    """Short pieces at the beginning, where short texts need detail, then longer ones."""
    parts = F.concat(F.regexp_extract_all(F.substring(paragraph, 1, 64), F.lit("(?s).{1,16}"), 0),
                     F.regexp_extract_all(F.substr(paragraph, F.lit(65)), F.lit("(?s).{1,64}"), 0))
    return F.array_join(F.transform(parts, lambda x: F.hex(F.xxhash64(x).bitwiseAND(0xFFFFFF))), _PIECE)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text counts as empty."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda s: F.split(s, "\n", -1))
    digests = F.transform(sections, lambda s: F.sha2(F.array_join(F.transform(s, lambda p: F.sha2(p, 256)), ""), 256))
    pieces = F.transform(sections, lambda s: F.array_join(F.transform(s, _pieces), _PARAGRAPH))
    return F.concat(F.sha2(F.array_join(digests, ""), 256), F.lit(":"), F.array_join(pieces, _SECTION))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprinted texts agree: 1 for equal roots, else the share of distinct pieces in common."""
    pieces = lambda x: F.array_distinct(F.filter(F.split(F.substring_index(x, ":", -1), "[ ;/]"), lambda p: p != ""))
    a, b = pieces(one), pieces(other)
    both = F.size(a) + F.size(b)
    share = F.when(both > 0, 2.0 * F.size(F.array_intersect(a, b)) / both).otherwise(0.0)
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1), 1.0).otherwise(share)


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Section and paragraph numbers at which two fingerprints differ; branches that agree aren't entered."""
    sections = lambda x: F.split(F.substring_index(x, ":", -1), _SECTION, -1)
    count = lambda a, b: F.greatest(F.size(a), F.size(b))
    differing = lambda a, b: F.filter(F.sequence(F.lit(0), count(a, b) - 1), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
    paragraphs = lambda x, i: F.split(F.coalesce(F.get(sections(x), i), F.lit("")), _PARAGRAPH, -1)
    return F.flatten(F.transform(differing(sections(one), sections(other)), lambda i: F.transform(
        differing(paragraphs(one, i), paragraphs(other, i)), lambda j: F.struct(i.alias("section"), j.alias("paragraph")))))
