"""Find credentials in texts, also those whose parts only mean something together.

Strong forms (assigned passwords and tokens, access ids, long hex keys) are reported wherever
they stand. Weak forms are common in harmless text: a short key assignment, a login name, an
address of a service. Of these, a key or a login is reported only if its complement lies in the
same scope, within `scope` characters: a key needs a login, an access id or an endpoint, and a
login needs a key or an assigned secret. The parts are joined by interval: every part stands in a
block of `scope` characters, blocks keep their outermost parts, and a candidate looks at its own
block and the two beside it. The work stays linear in the number of parts.

Positions come from the matches and the text between them, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.tables import saved

SCOPE = 200

STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
"""Kind: pattern, the group whose length counts, and its least length."""

_NAME = r"(?:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z]))"
"""Where a name may begin: also after a prefix, as in DB_PASS and secretAccessKey."""

WEAK = {
    "key": (_NAME + r"""(?i:pwd|pass|private_?key|auth|credentials?|access_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "login": (_NAME + r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 1, 3),
    "endpoint": (r"""\b[a-z][a-z0-9+.]{1,15}://[^\s"'<>]+""", 0, 8),
}

COMPLEMENTS = {"key": ("login", "access", "endpoint"), "login": ("key", "assign")}
"""Weak kinds that may be reported, and what must stand near them."""


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, kind, end) for the matches of a pattern, left to right, without overlap."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.zip_with(F.zip_with(found, counted, lambda m, g: F.struct(F.char_length(m).alias("size"), (F.char_length(g) >= least).alias("good"))),
                       F.slice(F.split(text, pattern), 1, F.size(found)), lambda m, gap: F.struct(F.char_length(gap).alias("gap"), m["size"].alias("size"), m["good"].alias("good")))
    empty = F.expr("cast(array() as array<struct<start:int,kind:string,end:int>>)")
    placed = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + p["gap"] + p["size"]).alias("at"),
            F.when(p["good"], F.concat(a["spans"], F.array(F.struct((a["at"] + p["gap"]).alias("start"), F.lit(kind).alias("kind"), (a["at"] + p["gap"] + p["size"]).alias("end"))))).otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts with a complement that begins within `scope` characters of them.

    parts: row (long), start, kind, end. Returns the same columns for the candidates that are linked.
    """
    block = F.floor(F.col("start") / scope)
    pairs = parts.sparkSession.createDataFrame([(kind, near) for kind, every in COMPLEMENTS.items() for near in every], "wanted string, kind string")
    helpers = parts.join(F.broadcast(pairs), "kind").groupBy("row", block.alias("block"), F.col("wanted").alias("kind")).agg(F.min("start").alias("low"), F.max("start").alias("high"))
    wanted = parts.where(F.col("kind").isin(*COMPLEMENTS)).withColumn("own", block).withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    near = F.when(F.col("block") < F.col("own"), F.col("start") - F.col("high")).when(F.col("block") > F.col("own"), F.col("low") - F.col("start")).otherwise(0) <= scope
    return wanted.join(helpers, ["row", "block", "kind"]).where(near).select("row", "start", "kind", "end").distinct()


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Per row of docs: its id, `strong` and `spans`: arrays of (start, kind, end), in order.

    strong has the strong forms alone, spans the linked weak ones as well. Ends are exclusive. A null
    or empty text has none. Every row is judged for itself, whatever its id.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    found = found.select("row", "id", *(_spans(F.col("text"), kind, *how).alias(kind) for kind, how in (STRONG | WEAK).items()))
    found = saved(found.select("row", "id", F.concat(*STRONG).alias("strong"), F.concat(*WEAK).alias("weak")), "secret-parts")

    parts = found.where(F.size("weak") > 0).select("row", F.explode(F.concat("strong", "weak")).alias("part")).select("row", "part.*")
    linked = linked_parts(parts, scope).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    return found.join(linked, "row", "left").select(F.col("id").alias(id_col), _in_order(F.col("strong")).alias("strong"), _in_order(F.coalesce(F.concat("strong", "linked"), "strong")).alias("spans"))


def _in_order(spans: Column) -> Column:
    """By start, then by kind in the order of STRONG and WEAK."""
    kinds = F.array(*(F.lit(k) for k in (*STRONG, *WEAK)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def secret_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id, counts of the strong forms, the SHA-256 of their places, and all places as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(docs, id_col, text_col).select(id_col, *map(count, STRONG), F.sha2(listed("strong").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
