"""Secret scan over versioned texts with a ledger of what was already scanned.

Every version of every path is addressed by the SHA-256 of its content. The ledger is a
table with one row per content and rule version; a scan reads only contents that lack a row
for a rule in force, and findings are joined back to all paths that hold the content. Rules
run as Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """Text matching ``pattern`` is a secret if its ``group`` has ``least`` characters.

    ``hint`` matches wherever a secret may be, and is quicker to test.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str

    @property
    def version(self) -> str:
        text = f"{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
        r"""(?i)(?:passw(?:or)?d|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12}"),
    Rule("hex", r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
)
_SPANS = "array<struct<start:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end of the rule's matches in code points, leftmost first, none overlapping.

    The text between the matches and the matches themselves add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"))
        found = F.when(F.length(part["value"]) >= rule.least, F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), found.otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(rule.hint), F.aggregate(parts, empty, add)["spans"]).otherwise(F.array().cast(_SPANS))


def _address(content: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(content, F.lit("")), 256))


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger table at path ``ledger`` lacks, and append the findings.

    ``versions`` is (path, content) by position. One writer at a time; a scan that fails
    appends nothing, and the next one repeats it.
    """
    path, content = (F.col(f"`{c}`") for c in versions.columns[:2])
    stored = versions.select(path.alias("path"), content.alias("content")).withColumn("blob", _address(F.col("content")))
    todo = stored.groupBy("blob").agg(F.min("path").alias("path"))
    wanted = F.array(*(F.lit(r.version) for r in rules))
    try:
        seen = versions.sparkSession.read.parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        todo = todo.join(seen, "blob", "left").withColumn(
            "rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
    except AnalysisException:  # no ledger yet
        todo = todo.withColumn("rules", wanted)
    todo = todo.where(F.size("rules") > 0).select(F.col("blob").alias("b"), F.col("path").alias("p"), "rules")
    # The contents stream past a hash table of what to scan, so that they need no sorting.
    fresh = stored.join(todo.hint("shuffle_hash"), F.col("path").eqNullSafe(F.col("p")) & (F.col("blob") == F.col("b")))
    found = fresh.select("blob", *(
        F.when(F.array_contains("rules", r.version), _spans(F.col("content"), r)).alias(r.kind) for r in rules))
    rows = F.array(*(F.struct(F.lit(r.version).alias("rule"), F.col(r.kind).alias("spans")) for r in rules))
    (found.dropDuplicates(["blob"]).select("blob", F.inline(rows)).where("spans is not null")
        .write.mode("append").parquet(ledger))


def find_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``secrets``: an array of (start, kind, end) for each whole content.

    Brings the ledger up to date first. Spans are in code points, the end exclusive, sorted
    by start and then in the order of the rules. All columns and rows stay, a column named
    ``secrets`` is replaced; null and empty contents have none.
    """
    update_ledger(versions, ledger, rules)
    order = F.array(*(F.lit(r.kind) for r in rules))
    kinds = F.create_map(*(F.lit(x) for r in rules for x in (r.version, r.kind)))
    hits = (
        versions.sparkSession.read.parquet(ledger)
        .where(F.col("rule").isin([r.version for r in rules]) & (F.size("spans") > 0))
        .dropDuplicates(["blob", "rule"])
        .select("blob", F.element_at(kinds, F.col("rule")).alias("kind"), F.inline("spans"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.struct("start", F.array_position(order, F.col("kind")).alias("nth"), "kind", "end"))).alias("found"))
    )
    content = F.col(f"`{versions.columns[1]}`")
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    secrets = F.transform("found", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    kept = [F.col(f"`{c}`") for c in versions.columns if c != "secrets"]
    own = versions.select(F.struct(*kept).alias("row"), _address(content).alias("own_blob"))
    return own.join(hits, own.own_blob == hits.blob, "left").select("row.*", F.coalesce(secrets, none).alias("secrets"))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """``text`` with each stretch covered by secrets replaced by ``MASK``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        apart = F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit(MASK)).alias("out"))
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when((span["start"] >= state["at"]), apart).otherwise(inside)

    masked = F.aggregate(secrets, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)
