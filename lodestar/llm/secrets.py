"""Secrets in documents, found through a trigram index.

For each rule a Boolean query of letter triples is derived from its regular
expression: any text that matches must contain all triples of one alternative. One
scan writes the postings (trigram, document) of the triples that some rule needs;
intersecting them gives the few documents on which a rule's expression has to run.
Rules without mandatory triples run on every text.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.keys import attach, let, with_text_key
from lodestar.session import checkpoint
from lodestar.sources.tables import read_table

MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least
    ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: What follows the first line of a private key: everything up to its END line or, if that is
#: missing, header fields, base64 lines and a shorter last one. Line ends can be written as \n.
#: Possessive repeats keep long keys off the stack, and the atomic group asks for no trigrams.
_BREAK = r"(?:\s|\\[nr]|[>#|\"',])*+"
_KEY_BODY = (
    r"(?>(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):\x20?[^\s\\]++)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+)*+"
    rf"(?:(?<=[A-Za-z0-9+/]{{16}})[\x20\t]++[A-Za-z0-9+/]++|{_BREAK}[A-Za-z0-9+/]++(?==*+[\x20\t\"',]*+(?:[\r\n\\]|(?![\s\S]))))?+=*+)")

RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Alternatives of lower-case trigrams, one of which every match contains in
    full; None if a match can do without any trigram."""
    def product(left: list[tuple], right: list[tuple]) -> list[tuple]:
        if len(left) * len(right) > MAX_ALTERNATIVES:
            return [(*a, "") for a in left]
        return [(*a[:-1], a[-1] + b[0], *b[1:]) for a in left for b in right]

    def fragments(items) -> list[tuple]:
        found: list[tuple] = [("",)]
        for op, value in items:
            name, gap = str(op), [("", "")]
            if name == "LITERAL":
                part = [(chr(value).lower(),)]
            elif name == "SUBPATTERN":
                part = fragments(value[3])
            elif name == "BRANCH":
                part = [f for branch in value[1] for f in fragments(branch)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                part = [("",), *fragments(value[2])]
            elif name == "MAX_REPEAT" and value[0] > 0:
                part = product(fragments(value[2]), gap)
            else:
                part = gap
            found = product(found, part)
        return found

    queries = {frozenset(f[i:i + 3] for f in way for i in range(len(f) - 2)) for way in fragments(regex_parser.parse(pattern))}
    return [set(way) for way in queries] if all(queries) else None


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(doc_id, text_key, kinds): the indexed rules whose trigrams a text contains."""
    ways = [(rule.kind, n, sorted(way)) for rule in rules for n, way in enumerate(trigram_query(rule.pattern) or [])]
    grams = sorted({gram for _, _, way in ways for gram in way})
    query = docs.sparkSession.createDataFrame([(k, n, len(way), g) for k, n, way in ways for g in way],
                                              "kind string, way int, needed int, gram string")
    present = let(F.lower("text"), lambda low: F.array_compact(F.array(
        *[F.when(F.contains(low, F.lit(gram)), F.lit(gram)) for gram in grams], F.lit(None).cast("string"))))
    postings = docs.select("doc_id", "text_key", F.explode(present).alias("gram"))
    return postings.join(F.broadcast(query), "gram").groupBy("doc_id", "text_key", "kind", "way", "needed") \
        .agg(F.count_distinct("gram").alias("n")).filter("n = needed") \
        .groupBy("doc_id", "text_key").agg(F.collect_set("kind").alias("kinds"))


def _matches(rule: SecretRule, order: int) -> Column:
    """Spans (start, order, kind, end) of a rule in ``text``, in code points. The text
    is read as (gap, match) pairs, whose lengths add up to the positions. The last gap
    reaches the end of the text, so that each character is passed once."""
    walk = F.lit(f"(?s)(.*?)(?:({rule.pattern})|\\z)")

    def spans(lengths: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                            (start + x["match"]).alias("end"))
            return F.struct((start + x["match"]).alias("at"), F.when(
                x["value"] >= rule.min_length, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        first = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))
        return F.aggregate(lengths, first, step, lambda state: state["spans"])

    parts = F.arrays_zip(*[F.transform(F.regexp_extract_all("text", walk, F.lit(group)), lambda s: F.length(s)).alias(name)
                           for name, group in (("gap", 1), ("match", 2), ("value", rule.group + 2))])
    return spans(parts)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): (doc_id, text, spans), where ``spans``
    is an array of (start, order, kind, end) sorted by start and then by the order of
    the rules. Positions are code points, ``end`` is exclusive. Spans of different
    rules may overlap. Null and empty texts have no spans."""
    keyed = with_text_key(docs)
    rows = attach(keyed, checkpoint(candidates(keyed, rules)))
    found = []
    for order, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            worth = F.array_contains("kinds", rule.kind)
        else:
            worth = F.col("text").rlike(rule.pattern)
        found.append(F.when(F.coalesce(worth, F.lit(False)), _matches(rule, order)).otherwise(_no_spans()))
    return rows.select("doc_id", "text", F.array_sort(F.flatten(F.array(*found))).alias("spans"))


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` (doc_id, text, lang, source, n_chars) with every secret replaced by
    ``mask`` and ``n_chars`` counted anew where the text changed."""
    spans = find_secrets(docs, rules).filter(F.size("spans") > 0) \
        .select("doc_id", F.xxhash64("text").alias("text_key"), "spans").dropDuplicates(["doc_id", "text_key"])

    def cut(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    rows = attach(docs.withColumn("text_key", F.xxhash64("text")), checkpoint(spans.withColumnRenamed("spans", "secret_spans")))
    changed = F.col("secret_spans").isNotNull()
    rows = rows.withColumn("text", F.when(changed, clean).otherwise(F.col("text")))
    return rows.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the three basic kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def listing(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("spans", lambda s: s["order"] < len(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listing(basic), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
