"""Token totals of a changing corpus, kept up to date from changes alone.

Every change of a document carries how it was before and how it is now.  The
old version counts negative and the new one positive, so an insert, a delete
and a revision are all sums of signed rows, and totals never need the
unchanged documents again.

Batches have consecutive numbers, as Structured Streaming gives them.  The
totals after a batch are a table of their own, built from the totals before it
and valid once Spark has marked it complete.  Repeating a batch that is in the
totals changes nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are cut before bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GROUPS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """The byte-pair tokenizer whose ranks are in ``path``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path or RANK_FILE), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def signed_totals(changes: DataFrame, version: str, path: str | None = None,
                  earlier: dict[str, str | None] | None = None) -> DataFrame:
    """What ``changes`` add to each total.

    ``changes`` has ``before`` and ``after``, structs with ``source``, ``lang`` and ``text``: an insert has no
    ``before``, a delete no ``after``. A NULL text has no tokens; a NULL source or language is a group of its own.
    ``version`` names the tokenizer in the totals. The tokenizer file must be at ``path`` on every machine.

    A document may have been counted by another tokenizer: then ``before`` has a field ``tokenizer`` with that
    version's name (NULL: the current one), and ``earlier`` says where the file of each such version is.
    """
    files = {**(earlier or {}), version: path}
    named = F.col("before.tokenizer") if "tokenizer" in changes.schema["before"].dataType.names else F.lit(None)
    parts = [F.struct(F.lit(sign).alias("sign"), *(F.col(side)[c].cast("string").alias(c) for c in ("source", "lang", "text")),
                      F.coalesce(counted_by.cast("string"), F.lit(version)).alias("tokenizer"), F.col(side).isNotNull().alias("there"))
             for side, sign, counted_by in (("before", -1, named), ("after", 1, F.lit(None)))]
    versions = changes.select(F.explode(F.array(*parts)).alias("v")).select("v.*").filter("there").drop("there")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {}
        for batch in batches:
            lengths = []
            for name, text in zip(batch.column("tokenizer").to_pylist(), batch.column("text")):
                if name not in encoders:
                    encoders[name] = load_tokenizer(files[name]).encode_ordinary
                lengths.append(len(encoders[name](text.as_py())) if text.is_valid else 0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*GROUPS, "sign")), pa.array(lengths, pa.int64())],
                                             [*GROUPS, "sign", "tokens"])

    counted = versions.mapInArrow(count, "source string, lang string, tokenizer string, sign int, tokens long")
    return counted.groupBy(*GROUPS).agg(
        F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("tokens")).alias("n_tokens"))


class TokenRollup:
    """Totals by source, language and tokenizer version in ``folder``, written by one job at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def last_batch(self) -> int | None:
        """Number of the last batch that is in the totals."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/after-*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        numbers = [int(f.getPath().getParent().getName().removeprefix("after-")) for f in found or ()]
        return max(numbers, default=None)

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that has any; no rows before the first batch."""
        last = self.last_batch()
        if last is None:
            return self.spark.createDataFrame([], TOTALS)
        return self.spark.read.schema(TOTALS).parquet(f"{self.folder}/after-{last}")

    def commit(self, batch: int, changes: DataFrame, version: str, path: str | None = None,
               earlier: dict[str, str | None] | None = None) -> bool:
        """Add a batch of changes (see ``signed_totals``) to the totals; false if it was in them already."""
        last = self.last_batch()
        if last is not None and batch <= last:
            return False
        if batch != (0 if last is None else last + 1):
            raise ValueError(f"batch {batch} does not follow batch {last}")
        both = self.totals().unionByName(signed_totals(changes, version, path, earlier))
        sums = both.groupBy(*GROUPS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        sums.filter("n_docs != 0 OR n_tokens != 0").write.mode("overwrite").parquet(f"{self.folder}/after-{batch}")
        return True
