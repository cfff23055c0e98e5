"""Secret scans with multipart credential linking, in Spark expressions only.

Three strong kinds are always reported: values assigned to secret-like names, access
identifiers and long hexadecimal runs.  Other parts of a credential say little alone:
account names, bare 40-character tokens and endpoint addresses.  These weak candidates
are reported only where an identifier and a secret co-occur.  To find that, the text is
covered by overlapping scopes; every part's interval is posted to the scopes it starts
in, and identifiers and secrets join on the scope.  Two parts up to ``reach`` code
points apart always share a scope, and parts over twice as far apart never do.

All work stays within a row, so rows are never shuffled, other columns stay as they
are, repeated rows get equal results and no document is limited in length.  Null and
empty texts hold no spans.  Offsets are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.tables import read_table

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ACCOUNT = r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}"""
BARE_TOKEN = (r"(?<![A-Za-z0-9+/=])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])"
              r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = r"""[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9][^\s"'<>]*"""
STRONG, WEAK = ("assign", "access", "hex"), ("account", "bare", "endpoint")
REACH = 200
MASK = "[secret]"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
CHUNK = 512


def spans(text: Column, pattern: str, kind: str, shortest_value: int = 0) -> Column:
    """Every match of ``pattern`` as ``start, rank, end, kind``; matches with a too short first group drop out.

    Positions are running sums over the texts between and inside matches.  They are summed in
    chunks, so a text with very many matches doesn't copy one growing array for each of them.
    """
    value_group = 1 if shortest_value else 0
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.transform(F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")),
                        lambda s: F.struct(F.length(s.gap).alias("gap"), F.coalesce(F.length(s.match), F.lit(0))
                                           .alias("size"), F.length(s.value).alias("value")))
    rank = (STRONG + WEAK).index(kind)

    def step(done: Column, s: Column) -> Column:
        start = done.at + s.gap
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + s.size).alias("end"),
                                 F.lit(kind).alias("kind")))
        kept = F.when(s.value >= shortest_value, F.concat(done.found, found)).otherwise(done.found)
        return F.struct((start + s.size).alias("at"), kept.alias("found"))

    def chunk(done: Column, i: Column) -> Column:
        begin = F.struct(done.at.alias("at"), F.array().cast(SPAN).alias("found"))
        part = F.aggregate(F.slice(steps, i * CHUNK + 1, CHUNK), begin, step)
        return F.transform(F.array(part), lambda p: F.struct(
            p.at.alias("at"), F.concat(done.found, F.array(p.found)).alias("found")))[0]

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    located = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(gaps) / CHUNK).cast("int")), begin, chunk,
                          lambda done: F.flatten(done.found))
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(SPAN))


def scopes(parts: Column, reach: int) -> Column:
    """Numbers of the scopes that parts start in; scope n covers ``2 * reach`` code points from ``n * reach``."""
    cell = F.transform(parts, lambda p: F.floor(p.start / reach))
    return F.array_union(cell, F.transform(cell, lambda c: c - 1))


def scan(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """Add ``strong`` and ``linked``: spans reported always, and those reported for the parts around them."""
    found = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    body, nothing = F.col("_text"), F.array().cast(SPAN)
    found = found.withColumns({"_assign": spans(body, ASSIGNED[0], "assign", ASSIGNED[1]),
                               "_access": spans(body, ACCESS, "access"), "_hex": spans(body, HEX, "hex"),
                               "_bare": spans(body, BARE_TOKEN, "bare"), "_account": spans(body, ACCOUNT, "account")})
    identifiers, secrets = F.concat("_access", "_account"), F.concat("_assign", "_hex", "_bare")
    both = (F.size(identifiers) > 0) & (F.size(secrets) > 0)
    found = found.withColumn("_joined", F.when(both, F.array_intersect(
        scopes(identifiers, reach), scopes(secrets, reach))).otherwise(F.array().cast("array<bigint>")))
    candidates = F.concat("_account", "_bare", spans(body, ENDPOINT, "endpoint"))
    within = F.filter(candidates, lambda c: F.arrays_overlap(scopes(F.array(c), reach), F.col("_joined")))
    return found.withColumns({
        "strong": F.array_sort(F.concat("_assign", "_access", "_hex")),
        "linked": F.when(F.size("_joined") > 0, F.array_sort(within)).otherwise(nothing),
    }).drop("_text", "_assign", "_access", "_hex", "_bare", "_account", "_joined")


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: Column, found: Column) -> Column:
    """The text with every reported stretch replaced; overlapping spans become one stretch."""

    def widen(merged: Column, s: Column) -> Column:
        last = F.element_at(merged, -1)
        grown = F.array(F.struct(last.start.alias("start"), F.greatest(last.end, s.end).alias("end")))
        own = F.array(F.struct(s.start.alias("start"), s.end.alias("end")))
        return F.when(s.start < last.end, F.concat(F.slice(merged, 1, F.size(merged) - 1), grown)).otherwise(
            F.concat(merged, own))

    edge = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))
    stretches = F.aggregate(F.array_sort(found), edge, widen)
    ends = F.concat(F.slice(F.transform(stretches, lambda s: s.start), 2, F.size(found) + 1), F.array(F.length(text)))
    kept = F.transform(F.arrays_zip(stretches.alias("s"), ends.alias("next")),
                       lambda p: F.substr(text, p.s.end + 1, p.next - p.s.end))
    return F.when(F.size(found) > 0, F.array_join(kept, MASK)).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with all reported secrets masked in ``text`` and ``n_chars`` kept true to it."""
    found = scan(docs.select(F.struct("*").alias("_row"), "text"))
    clean = found.select("_row", masked(F.col("text"), F.concat("strong", "linked")).alias("_clean"))
    new = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("long")}
    return clean.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """All secrets of every document, with counts and a digest of the strong kinds."""
    found = scan(read_table(spark, base, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in STRONG], F.sha2(listed(F.col("strong")), 256)
                        .alias("base_sha256"), listed(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
                        F.size("linked").cast("long").alias("n_linked"))
