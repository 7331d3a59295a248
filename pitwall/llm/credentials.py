"""Secret scan with linking of multipart credentials.

Plain patterns find assignments, access identifiers and long hexadecimal
strings.  Other parts are too common to report alone: high-entropy strings that
may be secret keys, and endpoint addresses.  Such weak candidates are reported
only where a complementary part stands within the same scope of ``scope``
characters: a key next to an access identifier, an endpoint next to an
identifier, a key or an assignment.  A key next to an endpoint is reported too.

Everything is DataFrame operations.  A regular expression marks its matches in
the text, and the lengths of the pieces between the marks give the positions.
Linking is an interval join on cells as wide as the scope.  A candidate is in
every cell it touches, a part also in those within the scope of either end;
spans of one kind never overlap, so a cell holds a bounded number of them.

Odd input: a null or empty text has no spans; rows with the same text share
their links; an empty table gives an empty result.  Positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import run_folder

MARK, CUT, OTHER = "\x01", "\x02", "\x03"  # the first two are for marking; a text's own become the third
CHUNK = 256  # pieces of a text whose matches are gathered at a time; even, as every second piece is a match
SPANS = "array<struct<start:int,end:int,kind:string>>"
# kind: (pattern before the value, pattern of the value, least length of the value)
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8),
    "access": ("", r"AKIA[A-Z0-9]{12,}", 16),
    "hex": ("", r"[0-9a-f]{32,}", 32),
}
WEAK = {
    "key": ("", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 40),
    "endpoint": ("", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 8),
}
COMPLEMENTS = {"key": ["access", "endpoint"], "endpoint": ["access", "key", "assign"]}


def spans(text: Column, kind: str, before: str, value: str, least: int) -> Column:
    """Array of (start, end, kind): the leftmost non-overlapping matches whose value is long enough."""
    marked = F.regexp_replace(F.translate(text, MARK + CUT, OTHER * 2), f"({before})({value})", f"{MARK}$1{CUT}$2{MARK}")
    pieces = F.split(marked, MARK)
    none = F.array().cast(SPANS)

    def add(a: Column, p: Column) -> Column:
        """Step over a piece, and note it if it is a match of enough length."""
        span = F.struct(a["at"].alias("start"), (a["at"] + F.length(p) - 1).alias("end"), F.lit(kind).alias("kind"))
        return F.struct(
            (a["at"] + F.length(p) - a["match"].cast("int")).alias("at"), (~a["match"]).alias("match"),
            F.when(a["match"] & (F.length(p) - F.instr(p, CUT) >= least), F.concat(a["found"], F.array(span))).otherwise(a["found"]).alias("found"),
            a["done"].alias("done"))

    def add_chunk(a: Column, i: Column) -> Column:
        start = F.struct(a["at"].alias("at"), F.lit(False).alias("match"), none.alias("found"), a["done"].alias("done"))
        return F.aggregate(F.slice(pieces, i * CHUNK + 1, F.lit(CHUNK)), start, add,
                           lambda x: F.struct(x["at"].alias("at"), F.concat(x["done"], F.array(x["found"])).alias("done")))

    chunks = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / CHUNK).cast("int"))
    found = F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("done")), add_chunk, lambda a: F.flatten(a["done"]))
    return F.when(F.instr(marked, MARK) > 0, found).otherwise(none)


def find_parts(docs: DataFrame) -> DataFrame:
    """doc_id, a key of the text, and the arrays ``strong`` and ``weak`` of its spans."""
    text = F.coalesce("text", F.lit(""))
    every = lambda kinds: F.concat(*[spans(text, k, *how) for k, how in kinds.items()])
    return docs.select("doc_id", F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length")).alias("text_key"),
                       every(STRONG).alias("strong"), every(WEAK).alias("weak"))


def link_parts(parts: DataFrame, scope: int = 256) -> DataFrame:
    """Per text_key the weak candidates that have a complementary part within ``scope`` characters."""
    every = (parts.where((F.size("weak") > 0) & (F.size("weak") + F.size("strong") > 1)).dropDuplicates(["text_key"])
             .select("text_key", F.explode(F.concat("strong", "weak")).alias("span")).select("text_key", "span.*"))
    cells = lambda reach: F.explode(F.sequence(F.floor((F.col("start") - reach) / scope), F.floor((F.col("end") + reach) / scope)))
    weak = every.where(F.col("kind").isin(*WEAK)).withColumn("cell", cells(0))
    near = every.where(F.col("kind").isin(*{k for kinds in COMPLEMENTS.values() for k in kinds})).select(F.col("text_key").alias("other_key"), F.col("start").alias("other_start"), F.col("end").alias("other_end"),
                        F.col("kind").alias("other_kind"), cells(scope).alias("other_cell"))
    fits = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        fits = fits | ((F.col("kind") == kind) & F.col("other_kind").isin(others))
    close = (F.col("other_start") - F.col("end") <= scope) & (F.col("start") - F.col("other_end") <= scope)
    return (weak.join(near, (F.col("text_key") == F.col("other_key")) & (F.col("cell") == F.col("other_cell")) & close & fits, "left_semi")
            .groupBy("text_key").agg(F.collect_set(F.struct("start", "end", "kind")).alias("linked")))


def scan_credentials(docs: DataFrame, scratch: str, scope: int = 256) -> DataFrame:
    """Per document its ``strong`` spans and the ``linked`` weak ones; ``scratch`` is a new folder for the parts."""
    find_parts(docs).write.parquet(f"{scratch}/parts")
    parts = docs.sparkSession.read.parquet(f"{scratch}/parts")
    none = F.array().cast(SPANS)
    links = link_parts(parts, scope)
    return parts.join(links, "text_key", "left").select("doc_id", "strong", F.coalesce("linked", none).alias("linked"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span by start, then kind in the order of the patterns, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in [*STRONG, *WEAK]])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("nth"), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and list of the credentials in each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = scan_credentials(docs, run_folder(spark, "credentials"))
    kinds = F.transform("strong", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in STRONG]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
                        _listed(F.concat("strong", "linked")).alias("spans"))
