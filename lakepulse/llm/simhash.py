"""SimHash near-duplicates by covering locality-sensitive hashing.

Every bit position gets a non-zero vector of ``radius + 1`` bits, and every non-zero vector v of
that length gives a table whose mask keeps the positions with an odd inner product with v.  Two
fingerprints that differ in at most ``radius`` positions always share a table: some v is
orthogonal to all the vectors of the positions in which they differ.  No near pair is missed,
unlike with masks drawn at random.

Documents meet as distinct fingerprints, so exact copies cost one row.  Fingerprints that share a
table entry are linked without forming their pairs: two of them differ in at most two bits exactly
if both lie within one flipped bit of a common value, and each links to the least fingerprint
around that value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .textdata import slices

SHINGLE_WORDS = 3
RADIUS = 2
BITS = 64


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The masks of the tables, as signed 64-bit integers."""
    vectors = [1 + i % ((1 << radius + 1) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 1 << radius + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def simhash(text: str | bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    from xxhash import xxh64_intdigest

    text = (text or b"") if isinstance(text, bytes) or text is None else text.encode()
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    width = min(shingle_words, len(words))
    begins = (ends - lengths + 1)[: len(words) - width + 1].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(begins, ends[width - 1:].tolist())], "<u8")
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65536):  # eight bytes become 64 columns
        votes += np.unpackbits(hashes[part: part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, **more: Column) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every document.

    Null and wordless texts have fingerprint zero.  ``more`` names further columns of longs.
    """
    names = ["doc_id", *more, "fingerprint"]

    def sketch(batches):
        for part in slices(batches):
            prints = [simhash(t, shingle_words) for t in part["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part[n] for n in names[:-1]), pa.array(np.array(prints, np.uint64).view(np.int64))], names=names)

    own = [c.alias(n) for n, c in more.items()]
    return docs.select(F.col("doc_id").cast("long"), *own, "text").mapInArrow(sketch, ", ".join(f"{n} long" for n in names))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect exactly the fingerprints within ``RADIUS`` bits of each other."""
    masks = F.array(*[F.lit(m) for m in covering_masks()])
    entries = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).withColumn("entry", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = entries.groupBy("table", "entry").count().where("count > 1").drop("count")
    # Within an entry only bits outside the mask differ: flip each of those, or none.
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(BITS)])
    near = (
        entries.join(shared, ["table", "entry"])
        .select("table", "mask", "fingerprint", F.explode(flips).alias("flip"))
        .where(F.col("flip").bitwiseAND(F.col("mask")) == 0)
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
        .distinct()
    )
    least = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return near.join(least, "value").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def _grouped(prints: DataFrame, first: Column) -> DataFrame:
    """``fingerprint, group, least`` of every distinct fingerprint; ``least`` is its smallest ``first``."""
    groups = connected_components(link_fingerprints(prints.select("fingerprint").distinct()))
    least = prints.groupBy("fingerprint").agg(F.min(first).alias("least"))
    return least.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("group", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the least document id reachable over links.

    Documents with equal fingerprints are linked, wordless ones included.  Repeated ids give one
    row per distinct fingerprint; a null id belongs to its group but never names it, unless the
    group has no other.
    """
    prints = fingerprints(docs, shingle_words).distinct().checkpoint()
    placed = _grouped(prints, F.col("doc_id"))
    names = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    named = placed.select("fingerprint", "group").join(names, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of every group of near-duplicates, with its own columns.

    The smallest id stays, and of several texts under that id the one with the smallest hash; a
    null id stays only in a group without any other.  Rows equal in id and text become one.
    """
    prints = fingerprints(docs, shingle_words, text_hash=F.xxhash64("text")).distinct().checkpoint()
    placed = _grouped(prints, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    kept = placed.groupBy("group").agg(F.min("least").alias("least")).select(F.col("least.doc_id").alias("_doc"), F.col("least.text_hash").alias("_hash"))
    text = "_".join(docs.columns)  # a name that no own column has
    hashed = docs.withColumn(text, F.xxhash64("text"))
    same = hashed["doc_id"].cast("long").eqNullSafe(kept["_doc"]) & (hashed[text] == kept["_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", text]).drop(text)
