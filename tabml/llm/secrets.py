"""Find secrets in every version of every document, scanning each content once.

Texts are addressed by their SHA-256.  A ledger table holds what each version
of each rule found in each content, so a later run scans only contents that
are new and rules that changed.  Findings are joined back to all documents
that hold the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import texts
from tabml.session import ensure_checkpoint_dir, run_dir
from tabml.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Texts without any of the characters ``needs`` are known not to match.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    needs: str = ""

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:16]}"


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12, group=2, needs=":=",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18, needs="K"),
    Rule("hex", r"[0-9a-f]{16,}", least=16, needs="0123456789abcdef"),
)
SPANS = "array<struct<start:int,end:int>>"


def scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows (blob, rule, spans) for ``blobs`` (blob, text, todo: the rule versions to apply)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r.version: (re.compile(r.pattern, re.ASCII), r) for r in rules}
        for batch in texts.slices(batches, "text"):
            blob, rule, spans = [], [], []
            for name, text, todo in zip(*(batch.column(c).to_pylist() for c in ("blob", "text", "todo"))):
                for version in todo:
                    pattern, r = compiled[version]
                    found = pattern.finditer(text) if not r.needs or any(c in text for c in r.needs) else ()
                    blob.append(name)
                    rule.append(version)
                    spans.append([{"start": m.start(), "end": m.end()} for m in found if len(m[r.group]) >= r.least])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(blob, pa.string()), pa.array(rule, pa.string()), pa.array(spans, kind)], ["blob", "rule", "spans"]
            )

    return blobs.select("blob", "text", "todo").mapInArrow(run, f"blob string, rule string, spans {SPANS}")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty where there is none yet."""
    try:
        return spark.read.schema(f"blob string, rule string, spans {SPANS}").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"blob string, rule string, spans {SPANS}")


def find_secrets(
    docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, keep: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` (columns ``keep``, default all) with findings: kind, start and end of each secret in ``text``.

    Positions count code points, the end exclusive; findings are ordered by
    start, then by the order of ``rules``.  The ledger in the folder ``ledger``
    gains what was not yet scanned.  A null text counts as empty and has no
    findings.  An input column named findings or blob is replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    names = [c for c in docs.columns if (keep is None or c in keep) and c not in ("findings", "blob")]
    text = F.coalesce("text", F.lit(""))
    versions = F.array(*(F.lit(r.version) for r in rules))
    done = read_ledger(spark, ledger).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    # Copies within a task meet before the shuffle, so a text held by very many documents moves few times.
    blobs = docs.select(F.sha2(text.cast("binary"), 256).alias("blob"), text.alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text")).join(done, "blob", "left")
    blobs = blobs.withColumn("todo", F.array_except(versions, F.coalesce("done", F.array().cast("array<string>"))))
    scan(blobs.where(F.size("todo") > 0), rules).write.mode("append").parquet(ledger)

    order = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (r.version, k)))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    found = read_ledger(spark, ledger).where(F.col("rule").isin([r.version for r in rules]) & (F.size("spans") > 0))
    found = found.select("blob", order[F.col("rule")].alias("k"), F.inline("spans")).distinct()
    found = found.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "k", "end"))).alias("at"))
    found = found.select(
        "blob", F.transform("at", lambda s: F.struct(kinds[s.k].alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("findings")
    ).checkpoint()
    held = docs.select(*names, F.sha2(text.cast("binary"), 256).alias("blob"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return held.join(found, "blob", "left").select(*names, F.coalesce("findings", empty).alias("findings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, by kind and position, from a ledger begun for this run."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, run_dir(spark, "secret-ledger"), keep=["doc_id"])
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(r.kind) for r in RULES), F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))
