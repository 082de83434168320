"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 of every text seen so far, one row per
distinct text.  New documents are reduced to one candidate per digest, the digests that the index
holds are taken out by a sort-merge anti-join, and the rest is appended.  The index side of that join
is read bucket by bucket and never shuffled, so a daily load costs what the load weighs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir

BUCKETS = 64
# A digest on more than one in so many rows is joined by broadcast; there are never more such digests.
HOT_SHARE = 2_000


def text_digests(docs: DataFrame) -> DataFrame:
    """Distinct ``doc_id, digest`` of the documents; a null text counts as empty.

    Rows equal in id and text are one document.  Null ids are one id, smaller than all others.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")).distinct()


class DigestIndex:
    """The digests of all texts loaded so far, with the document that was kept for each.

    Opens the index below ``path`` or creates an empty one.  ``buckets`` is fixed when an index is
    created: size it so that a bucket (about 50 bytes a text) fits in a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        path = path.rstrip("/")
        self.buckets = self._stored_buckets(path) or buckets
        self.name = f"text_digests_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, doc_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/buckets-{self.buckets}'"
        )

    def _stored_buckets(self, path: str) -> int | None:
        """The number of buckets of an index written earlier, from its folder's name."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return next((int(n.removeprefix("buckets-")) for n in names if n.startswith("buckets-")), None)

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> DataFrame:
        """Appends the texts that the index lacks and returns their rows (``digest, doc_id``).

        Of several new documents with one text, the largest id stays; a text loaded earlier keeps
        its earlier document.  Loading the same documents again adds nothing, so a load that
        was stopped is repeated whole.
        """
        candidates = digests.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        path = fresh_dir(self.spark, "new-digests")
        candidates.join(self.table().hint("merge"), "digest", "left_anti").write.parquet(path)
        new = self.spark.read.parquet(path)
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        return new

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """``doc_id, digest, keep_id, group_size, kept`` of documents whose texts have been loaded.

        ``keep_id`` is the document that stays for the text and ``group_size`` counts the given
        documents that have it.
        """
        groups = (
            digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
            .join(self.table().withColumnRenamed("doc_id", "keep_id").hint("merge"), "digest")
        )
        # A text copied onto a large share of all rows would gather them in one task.
        hot = F.broadcast(groups.where(F.col("group_size") * HOT_SHARE > digests.count()).checkpoint())
        most = digests.join(hot, "digest", "left_anti").join(groups.hint("merge"), "digest")
        found = most.unionByName(digests.join(hot, "digest"))
        return found.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def newest_first(digests: DataFrame, loads: int = 2) -> list[DataFrame]:
    """Cuts documents into about equal loads by descending id, null ids last.

    An index keeps what came first, so loading them in this order keeps the largest id of every text.
    """
    cuts = digests.agg(F.percentile_approx("doc_id", [1 - k / loads for k in range(1, loads)])).first()[0] or []
    doc_id, parts, below = F.col("doc_id"), [], F.lit(True)
    for cut in cuts:
        upper = F.coalesce(doc_id >= cut, F.lit(False))
        parts.append(digests.where(below & upper))
        below = ~upper
    return [*parts, digests.where(below)]


def keep_new(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Loads ``docs`` and returns those whose text the index lacked, one of each, with their columns."""
    new = index.add(text_digests(docs)).select(F.col("digest").alias("_digest"), F.col("doc_id").alias("_doc"))
    digest = F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256))
    same = (digest == new["_digest"]) & docs["doc_id"].cast("long").eqNullSafe(new["_doc"])
    return docs.join(new, same, "left_semi").dropDuplicates(["doc_id", "text"])
