"""Secret scan that judges a credential by who else has it.

A credential that many owners carry is an example copied from a manual; one
that a single owner has looks live. Candidates are found in every text by
pattern, reduced to a hash of their value, and counted over the repositories
and owners of the whole corpus. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.lines import row_key
from reelframe.runtime import materialize

#: Kinds that are always reported: pattern, group that holds the value, and its least length.
SURE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Kinds reported only if few owners have the value: tokens of known issuers, and long mixed strings.
LIKELY = {
    "issued": (r"(?<![A-Za-z0-9])(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|hf_|npm_)[A-Za-z0-9_-]{16,}", 0, 20),
    "mixed": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,31}[0-9])(?=[0-9+/_-]{0,31}[A-Za-z])[A-Za-z0-9+/_-]{32,}", 0, 32),
}
KINDS = [*SURE, *LIKELY]


def found_by(text: str, kind: str) -> Column:
    """All matches of a kind from left to right, as structs of start, kind number, end and value hash.

    The text is cut into parts that each end with a match, so that the lengths
    of the parts give the places. \\G keeps a part from starting anywhere but
    at the end of the one before, which makes the search linear.
    """
    pattern, group, least = (SURE | LIKELY)[kind]
    parts = F.regexp_extract_all(F.col(text), F.lit(rf"\G(?s:.*?){pattern}"), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint>>")

    def step(sofar: Column, part: Column) -> Column:
        end = sofar["at"] + F.length(part)
        match = F.regexp_extract(part, pattern, 0)
        value = F.regexp_extract(part, pattern, group)
        span = F.struct((end - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), F.xxhash64(value).alias("value"))
        spans = F.when(F.length(value) >= least, F.concat(sofar["spans"], F.array(span))).otherwise(sofar["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda sofar: sofar["spans"])
    return F.when(F.col(text).rlike(pattern), spans).otherwise(none)


def written(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def secrets(docs: DataFrame, repository: Column, owner: Column, max_owners: int = 2, max_repositories: int = 10) -> DataFrame:
    """Secrets of every document, with how many of them look live.

    ``docs`` has doc_id and text. Returns one row per row of ``docs``:
    row_key, doc_id, base (spans of the sure kinds), spans (these and the
    likely ones that at most ``max_owners`` owners and ``max_repositories``
    repositories have), n_live and n_example (spans of either kind by the same
    measure). Spans are structs of start, kind, end and value in code points,
    in order of place and kind. A null text has none; a null repository or
    owner counts as one of its own.
    """
    found = docs.select(
        row_key("doc_id", "text").alias("row_key"),
        F.col("doc_id").cast("long"),
        F.coalesce(repository, F.lit("")).alias("repository"),
        F.coalesce(owner, F.lit("")).alias("owner"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    found = found.select("row_key", "doc_id", "repository", "owner", *[found_by("text", kind).alias(kind) for kind in KINDS])
    found = materialize(found, "secret-candidates")
    base = F.array_sort(F.concat(*SURE))
    apart = lambda kind, taken: F.filter(kind, lambda s: ~F.exists(taken, lambda t: (t.start < s.end) & (s.start < t.end)))
    found = found.withColumn("base", base).withColumn("issued", apart("issued", F.col("base")))
    found = found.withColumn("likely", F.concat("issued", apart("mixed", F.concat("base", "issued"))))
    each = found.select("row_key", "repository", "owner", F.explode(F.concat("base", "likely")).alias("span"))
    # First once for each repository, so that a value copied everywhere is spread over many small sums.
    spread = (
        each.groupBy("span.value", "owner", "repository")
        .agg(F.count("*"))
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
        .select("value", "live")
    )
    judged = (
        each.select("row_key", "span", "span.value")
        .distinct()
        .join(spread, "value")
        .groupBy("row_key")
        .agg(
            F.collect_list(F.when(F.col("live") & (F.col("span.kind") >= len(SURE)), F.col("span"))).alias("more"),
            F.count_if("live").alias("n_live"),
            F.count_if(~F.col("live")).alias("n_example"),
        )
    )
    with_spans = found.where(F.size("base") + F.size("likely") > 0).join(judged, "row_key")
    none = F.lit(0).cast("long")
    return with_spans.select(
        "row_key", "doc_id", "base", F.array_sort(F.concat("base", "more")).alias("spans"), "n_live", "n_example"
    ).unionAll(
        found.where(F.size("base") + F.size("likely") == 0).select("row_key", "doc_id", "base", F.col("base").alias("spans"), none, none)
    )
