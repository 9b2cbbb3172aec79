"""Document fingerprints from spot signatures.

A spot signature is a chain of content words that follows a common word: the
places of articles and prepositions are typical of running text, while menus and
lists have few. A document's fingerprint is the set of its signatures, and two
documents are as alike as their sets overlap (Jaccard). Sets of very different
size cannot overlap much, so such pairs are settled by their lengths alone.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAIN_WORDS = 3
#: After so many words without a common word, each further word starts a signature until the next common one.
MAX_GAP = 8

#: Common words of English, French, German and Spanish that start a signature.
ANCHORS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux ce dans de des du en est et la le les ne par pas pour que qui sur un une "
    "auf das dem den der die ein eine einer ist mit nicht und von zu "
    "con del el los las no para por se su una y".split()
)
#: Words are runs of letters and digits; punctuation and symbols around them do not count.
WORD = re.compile(r"[^\W_]+")


def signatures(text: str | None, chain_words: int = CHAIN_WORDS) -> np.ndarray:
    """Distinct 32-bit signature hashes of a text, ascending.

    Whether a word starts a signature depends on the few words before it alone,
    so an edit changes only the signatures around it, also where it brings the
    first common word into a list of names. The start of a text counts as a
    place far from common words, which gives short texts signatures too. Near the
    end chains are shorter; a text without words has no signatures.
    """
    words = WORD.findall((text or "").lower())
    content = [word for word in words if word not in ANCHORS]
    digest = xxhash.xxh32_intdigest
    chains = set()
    before, gap = 0, MAX_GAP
    for word in words:
        if word in ANCHORS:
            gap = 0
        else:
            before += 1
            gap += 1
            if gap <= MAX_GAP:
                continue
        chains.add(digest(" ".join((word, *content[before : before + chain_words]))))
    return np.sort(np.fromiter(chains, dtype=np.uint32, count=len(chains)))


def jaccard(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Overlap of two signature sets; 0 if their sizes rule out ``at_least``. Two empty sets are equal."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < at_least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    likeness = shared / (small + large - shared)
    return likeness if likeness >= at_least else 0.0


def with_likeness(texts: DataFrame, text_col: str, other_cols: dict[str, str], at_least: float = 0.0) -> DataFrame:
    """Fingerprints of several texts per row and how alike they are to the first.

    ``other_cols`` maps each further text column to the name of its likeness.
    Adds ``<column>_fingerprint`` (eight hex digits per signature) for every
    text column and the likeness columns (0 to 1). NULL texts count as empty.
    """
    columns = [text_col, *other_cols]
    fields = [f"f{i}:string" for i in range(len(columns))] + [f"s{i}:double" for i in range(1, len(columns))]

    @F.arrow_udf(f"struct<{','.join(fields)}>")
    def compare(*arrays: pa.Array) -> pa.Array:
        sets = [[signatures(text.as_py()) for text in array] for array in arrays]
        prints = [pa.array([found.astype(">u4").tobytes().hex() for found in column], pa.string()) for column in sets]
        likeness = [pa.array([jaccard(a, b, at_least) for a, b in zip(sets[0], other)], pa.float64()) for other in sets[1:]]
        return pa.StructArray.from_arrays([*prints, *likeness], [name.partition(":")[0] for name in fields])

    def named(df: DataFrame, item: tuple[str, Column]) -> DataFrame:
        return df.withColumn(*item)

    compared = texts.withColumn("_compared", compare(*columns))
    added = {f"{column}_fingerprint": F.col(f"_compared.f{i}") for i, column in enumerate(columns)}
    added |= {name: F.col(f"_compared.s{i}") for i, name in enumerate(other_cols.values(), 1)}
    return reduce(named, added.items(), compared).drop("_compared")
