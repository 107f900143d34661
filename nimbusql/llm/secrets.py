"""Find secrets in texts through a ledger of what was scanned before.

Texts are addressed by their SHA-256, so copies and unchanged versions share
one blob. The ledger records which versions of which rules have read a blob
and what they found. A run scans only the blobs and rules missing there, adds
them, and joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusql.llm import text_arrays as ta
from nimbusql.session import work_dir
from nimbusql.sources import fs
from nimbusql.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret. Raise ``version`` with every change, so that old blobs are read again."""

    kind: str
    pattern: str
    #: Lower-case strings of which a text must hold one; none: always search.
    gates: tuple[str, ...] = ()
    #: The group that holds the secret and its least length.
    group: int = 0
    least: int = 0
    any_case: bool = False
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule(
        "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        gates=("password", "passwd", "secret", "token", "apikey", "api_key"), group=2, least=12, any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", gates=("akia",), least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?", gates=("private key",)),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", gates=("eyj",)),
    SecretRule("forge_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}", gates=("gho_", "ghp_", "ghr_", "ghs_", "ghu_")),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", gates=("xox",)),
    SecretRule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}", gates=("k_live_",)),
    SecretRule("url_login", r"\b[a-z][a-z0-9+.-]*://[^\s/:@]+:[^\s/:@]+@[^\s/]+", gates=("://",)),
)

FINDINGS = "array<struct<start:int,end:int,kind:string>>"


def find_secrets(text: str, rules: Sequence[SecretRule] = RULES) -> list[dict]:
    """Every finding in one text; positions count code points, ends are exclusive."""
    found, lower = [], text.lower()
    for rule in rules:
        if rule.gates and not any(gate in lower for gate in rule.gates):
            continue
        # Only the letters of English take part in either case.
        for m in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if len(m[rule.group]) >= rule.least:
                found.append({"start": m.start(), "end": m.end(), "kind": rule.kind})
    return found


def _blob(text):
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_history(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Findings of every row: ``doc_id, blob, findings``, one row per input row.

    ``ledger`` is a folder of its own, kept between runs; a missing one is
    started. Each row of ``docs`` is one version of a text. A null text counts
    as empty and has no findings.
    """
    spark = docs.sparkSession
    versions = docs.select("doc_id", _blob(F.col("text")).alias("blob"))
    wanted = F.array(*(F.lit(r.name) for r in rules))
    todo = versions.groupBy("blob").agg(F.min("doc_id").alias("first")).withColumn("todo", wanted)
    if fs.exists(spark, ledger):
        known = spark.read.parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        todo = todo.join(known, "blob", "left").withColumn("todo", F.array_except("todo", F.coalesce("known", F.array().cast("array<string>"))))
    unseen = todo.filter(F.size("todo") > 0).select(F.col("blob").alias("unseen"), "first", "todo")
    texts = docs.select("doc_id", "text").join(unseen, F.col("doc_id").eqNullSafe(F.col("first"))).filter(_blob(F.col("text")) == F.col("unseen"))
    by_name = {r.name: r for r in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in ta.slices(batches):
            found = [find_secrets(t or "", [by_name[n] for n in names]) for t, names in zip(batch["text"].to_pylist(), batch["todo"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"blob": batch["unseen"], "rules": batch["todo"], "findings": pa.array(found, kind)})

    texts.select("text", "unseen", "todo").mapInArrow(scan, f"blob binary, rules array<string>, findings {FINDINGS}").write.mode("append").parquet(ledger)
    current = F.array(*(F.lit(r.kind) for r in rules))
    hits = spark.read.parquet(ledger).filter(F.arrays_overlap("rules", wanted) & (F.size("findings") > 0))
    # A rule's earlier versions may have left findings of the same kind.
    fresh = F.filter("findings", lambda f: F.array_contains(F.transform(F.array_intersect("rules", wanted), lambda r: F.split_part(r, F.lit("@"), F.lit(1))), f["kind"]))
    per_blob = hits.select("blob", fresh.alias("findings")).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))
    order = lambda f: F.struct(f["start"].alias("start"), F.array_position(current, f["kind"]).alias("rank"), f["end"].alias("end"), f["kind"].alias("kind"))
    in_order = F.transform(F.array_sort(F.transform("findings", order)), lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind")))
    return versions.join(per_blob.select("blob", in_order.alias("findings")), "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")
    )


def redact(text: str | None, findings: Sequence) -> str | None:
    """The text with each finding replaced by its kind in brackets; overlapping ones become one."""
    out, at = [], 0
    for f in sorted(findings or (), key=lambda f: (f["start"], -f["end"])):
        if f["start"] >= at:
            out += [text[at : f["start"]], f"[{f['kind']}]"]
        at = max(at, f["end"])
    return "".join(out) + text[at:] if out else text


def redact_secrets(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; rows and columns stay as they are otherwise."""
    found = scan_history(docs, ledger, rules).filter(F.size("findings") > 0).groupBy("blob").agg(F.first("findings").alias("findings"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _blob(F.col("text")).alias("blob")).join(found, "blob", "left")
    without = F.udf(redact, "string", useArrow=True)
    text = F.when(F.col("findings").isNull(), F.col("row.text")).otherwise(without("row.text", "findings"))
    return rows.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document, from a new ledger."""
    found = scan_history(read_table(spark, root, "documents"), f"{work_dir(spark, 'secrets')}/ledger")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id", *map(count, base), F.sha2(joined(F.filter("findings", lambda f: f["kind"].isin(*base))), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans")
    )
