"""Drop lines that many documents share.

Each line's key is hashed, and the hashes are range-partitioned together with document and
position, sorted in that order. A hash found in very many documents then spreads over several
tasks, and each task streams through its part and keeps the first occurrence of a line in each
document. Their number per hash decides. The answer is small: for each document that loses
lines, the runs of lines it keeps, a run-length-compressed bitmap. Texts are cut only where asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case and nothing else changed; lower() does the same where all is ASCII, and faster."""
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """For documents with dropped lines: id, text_hash, n_dropped and keep_runs (start and length of runs of kept lines).

    A line's key is the line without white space at its ends and with A-Z lower-cased. Keys of at
    least min_chars characters found in at least min_docs documents lose all their lines.
    A document is told by id and text together: equal rows count once, rows that share an id but
    not the text are documents of their own, and a null id is an id like others.
    """
    text = F.col(f"`{text_col}`")
    keys = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_hash"),
                       F.posexplode(F.transform(_lines(_lower_ascii(text)), lambda line: F.btrim(line, F.lit(SPACE)))).alias("line", "key"))
    keys = keys.where(F.char_length("key") >= min_chars)
    lines = saved(keys.select("id", "text_hash", "line", F.xxhash64("key").alias("key")), "lines")

    ranged = lines.repartitionByRange("key", "id", "text_hash").sortWithinPartitions("key", "id", "text_hash", "line")
    order = Window.partitionBy("key", "id", "text_hash").orderBy("line")
    first = ranged.withColumn("place", F.row_number().over(order)).where("place = 1")
    common = saved(first.groupBy("key").count().where(F.col("count") >= min_docs).select("key"), "common-lines")

    dropped = lines.join(common, "key").groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    runs = F.expr("""filter(transform(concat(lines, array(2147483647)), (line, k) ->
        struct(coalesce(get(lines, k - 1) + 1, 0) as start, line - coalesce(get(lines, k - 1) + 1, 0) as length)), r -> r.length > 0)""")
    return dropped.select("id", "text_hash", F.size("lines").cast("long").alias("n_dropped"), runs.alias("keep_runs"))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Per row of docs: `row` (the whole row), n_lines, n_dropped and kept_text, its other lines joined again.

    A null or empty text is one empty line. A document that loses every line keeps an empty text.
    """
    bitmaps = saved(keep_bitmaps(docs, id_col, text_col, min_docs, min_chars).withColumnRenamed("id", "own_id"), "keep-bitmaps")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = F.col("row").getField(text_col)
    same = F.col("row").getField(id_col).eqNullSafe(F.col("own_id")) & (F.xxhash64(text) == F.col("text_hash"))
    joined = rows.join(bitmaps.hint("merge"), same, "left")  # the bitmaps grow with the documents: the same plan at every size
    kept = F.array_join(F.flatten(F.transform("keep_runs", lambda r: F.slice(_lines(text), r["start"] + 1, r["length"]))), "\n")
    return joined.select(
        "row", (F.octet_length(F.coalesce(text, F.lit(""))) - F.octet_length(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("n_dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(kept).alias("kept_text"))


def line_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id, n_lines, n_dropped and the SHA-256 of what is kept."""
    return drop_common_lines(docs, id_col, text_col).select(
        F.col("row").getField(id_col).alias(id_col), "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
