"""Finding short test items inside documents of any length.

The similarity of a short item and a long document is near 0 even when the document
holds the whole item, so documents are searched for a part of each item instead: its
smallest shingle hashes, as many as the item's size class needs.  An item of which
at most a fifth is missing cannot miss all of a sketch that holds more than a fifth
of it, so no match is lost.  Every document with a hit is then compared with the
full shingle set of the item.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.hashed_words import ALPHANUMERIC, hash_words, shingles
from larkspur.llm.texts import column, map_texts

#: Item shingles that a pass over the documents looks for; more items take more passes.
PASS_SHINGLES = 2_000_000

_FILTER_BITS = 22


def sketch_size(shingle_count: int, percent: int) -> int:
    """Hashes that an item's sketch needs, one for all items of its size class.

    Classes double in size.  Each sketch holds more hashes than the largest item of
    the class may lack.
    """
    largest = (1 << int(shingle_count).bit_length()) - 1
    return min(shingle_count, largest * (100 - percent) // 100 + 1)


class ItemIndex:
    """Sketches and shingle sets of some items, ready to look up documents."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]], percent: int) -> None:
        """``items``: number, words in a shingle, and sorted distinct shingle hashes."""
        self.percent = percent
        self.sets = {item: hashes for item, _, hashes in items}
        self.sketches = {}
        by_width = defaultdict(list)
        for item, width, hashes in items:
            by_width[width].append((item, hashes[:sketch_size(len(hashes), percent)]))
        for width, sketches in by_width.items():
            values = np.concatenate([s for _, s in sketches])
            owners = np.repeat([item for item, _ in sketches], [len(s) for _, s in sketches])
            order = np.argsort(values, kind="stable")
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[values >> np.uint64(64 - _FILTER_BITS)] = True
            self.sketches[width] = values[order], owners[order], maybe

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Items that each text contains, with how many of their shingles it has."""
        words = hash_words(texts, ALPHANUMERIC)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for width, (values, owners, maybe) in self.sketches.items():
            found = shingles(words, width)
            at = np.flatnonzero(maybe[found.hashes >> np.uint64(64 - _FILTER_BITS)])
            left = np.searchsorted(values, found.hashes[at])
            hit = values[np.minimum(left, len(values) - 1)] == found.hashes[at]
            at, left = at[hit], left[hit]
            right = np.searchsorted(values, found.hashes[at], side="right")
            candidates = defaultdict(set)
            for text, a, b in zip(np.searchsorted(found.first, at, side="right") - 1, left, right):
                candidates[text].update(owners[a:b].tolist())
            for text, items in candidates.items():
                own = np.unique(found.hashes[found.first[text]:found.first[text + 1]])
                for item in sorted(items):
                    wanted = self.sets[item]
                    places = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    shared = int((own[places] == wanted).sum())
                    if 100 * shared >= self.percent * len(wanted):
                        out[text].append({"item": item, "n_shingles": len(wanted), "n_shared": shared})
        return out


def find_contained(docs: DataFrame, items: DataFrame, *, words: int = 5, percent: int = 80, text: str = "text",
                   key: str = "doc_id", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it has ``percent`` hundredths or more.

    An item is the set of its ``words``-word shingles; one with fewer words is a
    single shingle and must occur whole.  Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lower-cased, so that punctuation and line
    breaks make no difference.  Returns the document's key, the item's key,
    ``n_shingles`` of the item and ``n_shared`` of them in the document.  Items and
    documents without words match nothing; repeated rows match once each.
    """

    def sets(texts: pa.Array) -> list:
        cut = hash_words(texts, ALPHANUMERIC)
        found = shingles(cut, words)
        return [np.minimum(np.diff(cut.first), words),
                [np.unique(found.hashes[a:b]).tobytes() for a, b in zip(found.first[:-1], found.first[1:])]]

    listed = (map_texts(items, item_text, [item_key], "width int, hashes binary", sets).where("width > 0")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    total = listed.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    passes = max(1, -(-total // (8 * PASS_SHINGLES)))
    result = None
    for i in range(passes):
        part = listed.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == i)
        rows = part.select("row", "width", "hashes").collect()
        index = ItemIndex([(r["row"], r["width"], np.frombuffer(r["hashes"], np.uint64)) for r in rows], percent)
        shipped = docs.sparkSession.sparkContext.broadcast(index)
        found = (map_texts(docs, text, [key], "matches array<struct<item: long, n_shingles: long, n_shared: long>>",
                           lambda texts, shipped=shipped: [shipped.value.matches(texts)])
                 .select(column(key), F.inline("matches"))
                 .join(F.broadcast(part.select(F.col("row").alias("item"), column(item_key).alias("_item_"))), "item")
                 .select(column(key), F.col("_item_").alias(item_key), "n_shingles", "n_shared"))
        result = found if result is None else result.union(found)
    return result
