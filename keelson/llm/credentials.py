"""Scan for credentials, with their ownership across the corpus.

Regular expressions find candidate spans.  How many owners (sources) and
repositories (documents) carry the same value then tells examples that everyone
copies from credentials that look live because one owner alone has them.
Values that read as ordinary words ("password: forgotten") are reported, but
neither count as live nor are masked.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, staged, text_or_empty

#: Per kind: pattern, group that holds the secret value, and the least length of that value.
#: `opaque` finds long random-looking words, such as keys without a name before them.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")
#: Assigned values that are words, names in code or short numbers.
_WORD = r"(?:[A-Za-z]?[a-z]+(?:[A-Z][a-z]{2,})*|[A-Z]+|[0-9]{1,4})"
ORDINARY = rf"^[+/_.=-]*{_WORD}(?:[+/_.=-]+{_WORD})*[+/_.=-]*\z"
#: No words, whatever their letters, are this long.
LONGEST_ORDINARY = 200
#: A key without a name has a run of letters and digits longer than the last part of a UUID.
MIXED_RUN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{13,}"
#: Words, capitals and numbers: short in random text, long in names and addresses.
UNIT = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
#: A value that at least this many owners carry is a copied example.
COPIED_OWNERS = 3


def looks_random(value: Column) -> Column:
    """Whether a long word changes between letters, capitals and digits as keys do, unlike slugs, UUIDs and names in code."""
    units, numbers = F.regexp_count(value, F.lit(UNIT)), F.regexp_count(value, F.lit("[0-9]+"))
    return value.rlike(MIXED_RUN) & ((3 * units >= F.length(F.regexp_replace(value, "[_-]", ""))) | (numbers >= 4))


def _is_plain(kind: str, found: Column, value: Column) -> Column:
    """Whether an assigned value is no more than ordinary words; a value in quotes is taken as a real one."""
    if kind != "assign":
        return F.lit(False)
    before = F.substring(found, F.length(found) - F.length(value), F.lit(1))
    return (F.when(before.isin('"', "'") | (F.length(value) > LONGEST_ORDINARY), False)
            .otherwise(value.rlike(ORDINARY) & value.rlike("[A-Za-z]")))


def _spans(text: str, kind: str) -> Column:
    """Matches of one kind in order: array of (start, end, kind, value, plain); code points, end exclusive."""
    pattern, group, least = PATTERNS[kind]
    quoted = F.lit(pattern)
    found = F.regexp_extract_all(text, quoted, F.lit(0))
    values = F.regexp_extract_all(text, quoted, F.lit(group)) if group else found
    # The text between matches gives their places: match i starts after i + 1 gaps and i matches.
    gaps = F.transform(F.split(F.col(text), pattern, -1), lambda g: F.length(g))
    parts = F.arrays_zip(found.alias("found"), values.alias("value"), gaps.alias("gap"))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,value:string,plain:boolean>>")
    start = lambda acc, p: acc["at"] + p["gap"]
    placed = F.aggregate(
        F.filter(parts, lambda p: p["found"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda acc, p: F.struct(
            (start(acc, p) + F.length(p["found"])).alias("at"),
            F.when(F.length(p["value"]) >= least, F.concat(acc["spans"], F.array(F.struct(
                start(acc, p).alias("start"), (start(acc, p) + F.length(p["found"])).alias("end"),
                F.lit(kind).alias("kind"), p["value"].alias("value"),
                _is_plain(kind, p["found"], p["value"]).alias("plain"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(empty)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Add `spans`, all candidate spans of the whole text by start, then kind as listed in PATTERNS.

    A null text counts as empty.  Opaque words must look random and have a
    value that no other kind found.  docs has no columns of the names added here.
    """
    texts = docs.withColumn("_text", text_or_empty())
    for kind in PATTERNS:
        texts = texts.withColumn(f"_{kind}", _spans("_text", kind))
    base = F.concat(*[F.col(f"_{k}") for k in BASE_KINDS])
    opaque = F.filter("_opaque", lambda s: looks_random(s["value"])
                      & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    rank = {kind: i for i, kind in enumerate(PATTERNS)}
    ranked = lambda s: F.struct(s["start"].alias("start"), F.element_at(F.create_map(
        *[F.lit(x) for item in rank.items() for x in item]), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"), s["plain"].alias("plain"))
    spans = F.when(F.size(base) + F.size("_opaque") > 0,
                   F.array_sort(F.transform(F.concat(base, opaque), ranked))
                   ).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,plain:boolean>>"))
    return texts.withColumn("spans", spans).drop("_text", *[f"_{k}" for k in PATTERNS])


def value_ownership(found: DataFrame) -> DataFrame:
    """Per value hash: in how many repositories and by how many owners it occurs.

    found has owner, repository and spans.  Distinct triples are counted in two
    steps, each combined before its shuffle, so a value that a third of all
    documents carry is no burden.  A missing owner counts as one owner.
    """
    values = found.select(F.coalesce("owner", F.lit("")).alias("owner"), "repository",
                          F.explode(F.transform("spans", lambda s: F.sha2(s["value"], 256))).alias("value"))
    owners = values.distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def judge_spans(found: DataFrame, copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """row_id and spans, each with `copied` and `repositories`, for the rows of found that have any.

    found has row_id, owner, repository and spans.  Every span stays, whatever
    its kind: copies of a document under another source do not hide its secrets.
    """
    some = found.where(F.size("spans") > 0)
    each = some.select("row_id", F.explode("spans").alias("span")).withColumn("value", F.sha2("span.value", 256))
    judged = each.join(value_ownership(some), "value").withColumn("copied", F.col("owners") >= copied_owners)
    return judged.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct(
        "span.start", "span.rank", "span.end", "span.kind", "span.plain", "copied", "repositories"))).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Every row's doc_id with counts and places of its secrets; docs has doc_id, text and source.

    n_plain counts assigned ordinary words, n_copied examples and n_live the others; n_reused are
    the live ones that other documents hold too, so that changing them takes more than one edit.
    Rows without secrets count 0 and have empty lists; an empty table gives no rows.
    """
    found = staged(find_candidates(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "text", F.col("source").alias("owner"),
        F.col("doc_id").alias("repository"))).drop("text"), "secrets")
    all_rows = found.select("row_id", "doc_id").join(judge_spans(found), "row_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array()))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return all_rows.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        *[F.size(F.filter("spans", test)).cast("long").alias(name) for name, test in [
            ("n_copied", lambda s: s["copied"] & ~s["plain"]), ("n_live", lambda s: ~s["copied"] & ~s["plain"]),
            ("n_plain", lambda s: s["plain"]),
            ("n_reused", lambda s: ~s["copied"] & ~s["plain"] & (s["repositories"] > 1))]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """docs with secrets replaced: [SECRET] where one owner or few have the value, [EXAMPLE] where many do.

    docs has doc_id, text and source; all its rows and other columns stay as they are, whatever
    their names, but n_chars follows the new text.  Overlapping spans are
    replaced as one; assigned ordinary words stay.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = staged(find_candidates(docs.select(
        others.alias("others"), "text", F.monotonically_increasing_id().alias("row_id"), F.col("source").alias("owner"),
        F.col("doc_id").alias("repository"))), "secrets")
    clean = found.where(F.size("spans") == 0)
    hit = found.where(F.size("spans") > 0).drop("spans").join(judge_spans(found), "row_id", "left")
    state = F.aggregate(
        F.filter(F.coalesce("spans", F.array()), lambda s: ~s["plain"]), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["text"].alias("text")))
        .otherwise(F.struct(s["end"].alias("at"), F.concat(
            acc["text"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]),
            F.when(s["copied"], F.lit("[EXAMPLE]")).otherwise(F.lit("[SECRET]"))).alias("text"))))
    masked = hit.withColumn("_state", state).withColumn(
        "text", F.concat("_state.text", F.expr("substring(text, _state.at + 1)")))
    column = lambda c: F.col("text") if c == "text" else F.col("others")[c].alias(c)
    length = lambda c: F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else column(c)
    return clean.select(*map(column, docs.columns)).union(masked.select(*map(length, docs.columns)))


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, with examples told from live ones by how many sources carry them."""
    return secret_report(read_table(spark, folder, "documents"))
