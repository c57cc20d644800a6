"""Document fingerprints from a Merkle tree over paragraphs and sections.

A text's paragraphs are its lines.  Each is cut into pieces of a few words where the
words themselves say so, by their hashes, so an insertion moves no other border.  The
pieces' digests are the leaves; a paragraph's digest covers its pieces, a section's a
few paragraphs, again cut by content, and the root all sections.  Equal roots mean
equal texts; where roots differ, only sections without an equal are searched for edits.
The fingerprint is the root followed by the ``LEAVES`` least leaf digests, which are a
fair sample of a long text, so two fingerprints alone tell how much two texts share.

Everything is built from Spark's column functions.

Defined results: a null text counts as empty and has one empty paragraph; helper columns
are named so that they don't clash with those of the table; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word with the blank after it, a number, or any other single character.
TOKEN = r"(?s)\p{IsLatin}{1,64} ?|[0-9]{1,64} ?|."
#: One in so many tokens ends a piece, and one in so many paragraphs a section.
PIECE, SECTION = 4, 8
#: Leaves of a fingerprint at most, and hexadecimal digits of each.
LEAVES, KEPT = 256, 6
_END = "\x00\x01"


def _cut(parts: Column, one_in: int) -> Column:
    """Join ``parts`` and cut after those whose hash is divisible by ``one_in``."""
    ends = lambda part: F.pmod(F.xxhash64(part), F.lit(one_in)) == 0
    marked = F.transform(parts, lambda part: F.when(ends(part), F.concat(part, F.lit(_END))).otherwise(part))
    return F.filter(F.split(F.array_join(marked, ""), f"(?<={_END})"), lambda piece: piece != "")


def piece_digests(text: Column) -> Column:
    """The tree's leaves: an array of piece digests for every paragraph."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.transform(
        _cut(F.regexp_extract_all(line, F.lit(TOKEN), F.lit(0)), PIECE), lambda piece: F.md5(piece)))


def paragraph_digests(pieces: Column) -> Column:
    return F.transform(pieces, lambda own: F.md5(F.array_join(own, "")))


def with_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the column ``name``: the root digest, a colon, and the least leaf digests in ascending order."""
    tree = docs.withColumn("_tree_pieces", piece_digests(F.coalesce(text_col, F.lit(""))))
    sections = F.transform(_cut(paragraph_digests(F.col("_tree_pieces")), SECTION), lambda section: F.md5(section))
    leaves = F.transform(F.flatten("_tree_pieces"), lambda digest: F.substring(digest, 1, KEPT))
    least = F.slice(F.array_sort(F.array_distinct(leaves)), 1, LEAVES)
    return tree.withColumn(name, F.concat(F.sha2(F.array_join(sections, ""), 256), F.lit(":"), F.array_join(least, ""))).drop(
        "_tree_pieces")


def likeness(a: Column, b: Column) -> Column:
    """Twice the distinct pieces that two texts share over the pieces of both, 1 for equal roots.

    Long texts are judged by the least leaves of both together, which either fingerprint would hold.
    """
    leaves = lambda c: F.regexp_extract_all(F.substring_index(c, ":", -1), F.lit(f".{{{KEPT}}}"), F.lit(0))
    whole = (F.size(leaves(a)) < LEAVES) & (F.size(leaves(b)) < LEAVES)
    either = F.slice(F.array_sort(F.array_union(leaves(a), leaves(b))), F.lit(1), F.when(whole, 2 * LEAVES).otherwise(LEAVES))
    both = F.size(F.array_intersect(either, F.array_intersect(leaves(a), leaves(b))))
    same = F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1)
    return F.when(same, F.lit(1.0)).otherwise(F.coalesce(2 * both / F.nullif(both + F.size(either), F.lit(0)), F.lit(0.0)))


def edited_paragraphs(texts: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add ``edited`` and ``removed``: numbers, from 0, of new paragraphs that the old text lacks, and the reverse."""
    trees = texts
    for side, column in (("_old", old_col), ("_new", new_col)):
        trees = trees.withColumn(f"{side}_paragraphs", paragraph_digests(piece_digests(F.coalesce(column, F.lit("")))))
        trees = trees.withColumn(f"{side}_sections", _cut(F.col(f"{side}_paragraphs"), SECTION))

    def missing(side: str, other: str) -> Column:
        changed = F.array_join(F.array_except(f"{side}_sections", f"{other}_sections"), "")
        paragraphs = F.array_except(F.filter(f"{side}_paragraphs", lambda p: F.contains(changed, p)), F.col(f"{other}_paragraphs"))
        numbers = F.sequence(F.lit(0), F.size(f"{side}_paragraphs") - 1)
        return F.filter(numbers, lambda i: F.array_contains(paragraphs, F.get(f"{side}_paragraphs", i)))
    return trees.select(*texts.columns, missing("_new", "_old").alias("edited"), missing("_old", "_new").alias("removed"))
