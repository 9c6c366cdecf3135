"""Find credentials in texts, and link the parts of those that only count together.

Some strings are secrets on sight: a value assigned to a name such as password, an access key id, a long
hexadecimal number. Others are weak candidates: forty characters that look random may be the secret half
of a key pair or just an identifier, and a user name is harmless alone. Weak candidates are reported only
if the parts that complete them lie within SCOPE characters in the same document: an access key id for
the secret half, an address and a secret for a user name. The parts are linked by an interval join within
the document: both sides are merged in order of place, and a running maximum tells how far the other side has
reached. So time grows with the number of matches, not with that of their pairs. All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import free_name, read_table, running

SCOPE = 300
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# The same spans as of runs of any length of which those of 24 and more are kept.
HEX = r"[0-9a-f]{24,}"
KEY_HALF = r"(?<![A-Za-z0-9/+])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
USER = r"""(?i)\b(?:user(?:_?name)?|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
ADDRESS = r"""(?i)\b(?:[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[a-z0-9.-]+)"""
KINDS = ("assign", "access", "hex", "key_half", "user")
SPAN = "struct<start:int,rank:int,end:int>"
SPANS = f"array<{SPAN}>"
# Texts are cut at spans through blocks of this many characters, so that no cut counts from the text's start.
BLOCK = 1000


def _spans(text: Column, pattern: str, rank: int, least: int = 1, group: int = 0) -> Column:
    """Start and end of each match in code points, of those whose group has at least `least` characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"), values.alias("value"))  # one more text than matches
    sizes = F.transform(parts, lambda p: F.struct(
        (F.length(p["before"]) + F.coalesce(F.length(p["match"]), F.lit(0))).alias("end"), F.length(p["match"]).alias("size"), F.length(p["value"]).alias("value")))
    places = running(sizes, lambda before, own: F.struct((before["end"] + own["end"]).alias("end"), own["size"].alias("size"), own["value"].alias("value")))
    spans = F.transform(F.filter(places, lambda p: p["value"] >= least), lambda p: F.struct((p["end"] - p["size"]).alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end")))
    return F.when(text.rlike(pattern), spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def _near(spans: Column, others: Column) -> Column:
    """The spans that, widened by SCOPE, meet one of the others."""
    def mark(at: Column, side: int, reach: Column, span: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(side).alias("side"), reach.cast("int").alias("reach"), span.cast(SPAN).alias("span"))

    # At equal places the others come first: a span's last place still meets what starts there.
    merged = F.concat(F.transform(others, lambda o: mark(o["start"], 0, o["end"], F.lit(None))), F.transform(spans, lambda s: mark(s["end"] + SCOPE, 1, F.lit(None), s)))
    reached = running(F.array_sort(merged), lambda before, own: F.struct(
        own["at"].alias("at"), own["side"].alias("side"), F.greatest(before["reach"], own["reach"]).alias("reach"), own["span"].alias("span")))
    return F.transform(F.filter(reached, lambda m: (m["side"] == 1) & (m["reach"] >= m["span"]["start"] - SCOPE)), lambda m: m["span"])


def find_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """Add the column `name` to docs: an array of (start, rank, end), ordered by start; rank is the place
    of the kind in KINDS, positions are code points from 0, the end is exclusive.

    A null or empty text has none. Rows are looked at one by one, so repeated rows and extra columns stay
    as they are; an empty table gives an empty one. An earlier column of that name is replaced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumn(name, F.struct(_spans(text, ASSIGN, 0, 6, 2).alias("assign"), _spans(text, ACCESS, 1, 20).alias("access"), _spans(text, HEX, 2).alias("hex")))
    strong, none = F.col(name), F.array().cast(SPANS)
    halves = F.when(F.size(strong["access"]) > 0, _near(_spans(text, KEY_HALF, 3), strong["access"])).otherwise(none)
    users = F.when((F.size(strong["assign"]) > 0) & text.rlike(USER), _near(_near(_spans(text, USER, 4), strong["assign"]), _spans(text, ADDRESS, 5))).otherwise(none)
    return found.withColumn(name, F.array_sort(F.concat(strong["assign"], strong["access"], strong["hex"], halves, users)))


def _piece(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from start to end of a text that is given as blocks."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), start - first * BLOCK + 1, end - start)


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """docs with each secret replaced by mark; overlapping ones together by one.

    All rows and columns stay, whatever the columns' names; a text without secrets, null or empty stays as
    it is, and an empty table gives an empty one."""
    name = free_name(docs, "secrets")
    found, spans = find_secrets(docs, name), F.col(name)
    # What stays begins where the secrets so far end (reach) and goes on to the next one, after the last one to the end.
    reach = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.greatest))
    gaps = F.zip_with(spans, reach, lambda s, end: F.struct(end.alias("start"), F.coalesce(s["start"], F.lit((1 << 31) - 1)).alias("end")))
    cut = F.struct(F.filter(gaps, lambda g: g["end"] >= g["start"]).alias("gaps"), F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"))
    found = found.withColumn(name, F.when(F.size(spans) > 0, cut))
    clean = F.array_join(F.transform(spans["gaps"], lambda g: _piece(spans["blocks"], g["start"], g["end"])), mark)
    return found.withColumn("text", F.when(spans.isNotNull(), clean).otherwise(F.col("text"))).select(*docs.columns)


def document_secrets(spark, folder: str) -> DataFrame:
    """Per document the number of secrets of each plain kind, a digest of these and the list of all."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(written(F.filter("secrets", lambda s: s["rank"] < 3)).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
