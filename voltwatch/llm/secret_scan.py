"""Secrets in texts: assigned passwords and tokens, access keys, long hex strings, and credentials in parts.

A credential often comes in parts: an identifier, a secret and an endpoint, none
of which is telling alone.  Weak candidates for such parts are joined with the
parts of other roles near them and reported only if they complement each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.llm.spans import with_spans
from voltwatch.llm.storage import divided, stored

#: Secrets that stand alone, and the least length of what must be long enough.
#: Runs of hexadecimal digits and access keys below it can't match a longer part of themselves.
STRONG = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
LEAST_VALUE = 6
#: Weak candidates: an account name, a random-looking string, a host to log in to.
WEAK = {
    "identifier": r"""(?i:user(?:name)?|login|client_?id|account_?id)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9@_.-]{3,}+""",
    "opaque": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "endpoint": r"(?i:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9._~:/?#@!$&()*+,;=%-]++",
}
#: The role that each kind plays in a credential.
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier",
         "identifier": "identifier", "endpoint": "endpoint"}
#: Code points between two parts of one credential, at most.
SCOPE = 200


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row for each row of ``docs``: its id, ``text_key`` (a hash of its text) and ``spans``.

    ``spans`` is an array of (start, rank, end, kind, text), ordered by start and
    then by kind as in ``STRONG`` and ``WEAK``; positions count code points.
    A weak candidate is among them only if it and a part within ``scope`` code
    points complement each other: one is a secret, the other isn't.  A null or
    empty text has an empty array.  Null or repeated ids and repeated rows are
    kept as they are; further columns are ignored.
    """
    text = F.col("text")
    guards = {"assign": text.rlike("(?i:pass|secret|token|api)"), "access": text.contains("AKIA"),
              "hex": text.rlike(STRONG["hex"]), "identifier": text.rlike("(?i:user|login|client|account)"),
              "opaque": text.rlike(WEAK["opaque"]), "endpoint": text.contains("://")}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = with_spans(rows, "text", {f"__{k}": (guards[k], p) for k, p in (STRONG | WEAK).items()})
    found = stored(found.select(
        "id", F.xxhash64("text").alias("text_key"),
        F.concat(*[_kept(k) for k in STRONG]).alias("strong"), F.concat(*[_kept(k) for k in WEAK]).alias("weak")),
        "secret-parts")
    linked = _linked(found.where(F.size("weak") > 0), scope)
    same = F.col("f.id").eqNullSafe(F.col("l.id")) & (F.col("f.text_key") == F.col("l.text_key"))
    spans = F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.concat("strong", "linked"))
    return found.alias("f").join(linked.alias("l"), same, "left").select(
        F.col("f.id").alias(id_col), F.col("f.text_key").alias("text_key"), F.array_sort(spans).alias("spans"))


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """Weak candidates near a part that complements them, by id and text.

    An interval join that looks only at the nearest part on either side: running
    extremes over the parts of one text, in order of position, tell whether any
    part of the other sort reaches into the scope.  No pairs are made.
    """
    parts = found.select("id", "text_key", F.explode(F.concat("strong", "weak")).alias("part"))
    secret = F.col("part.kind").isin([k for k, role in ROLES.items() if role == "secret"])
    text = Window.partitionBy("id", "text_key")
    before = text.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    after = text.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    ends = lambda which: F.max(F.when(which, F.col("part.end"))).over(before)
    starts = lambda which: F.min(F.when(which, F.col("part.start"))).over(after)
    near = lambda which: ((F.col("part.start") - ends(which) <= scope)
                          | (starts(which) - F.col("part.end") <= scope))
    return (parts.withColumn("complete", F.when(secret, near(~secret)).otherwise(near(secret)))
            .where(F.col("complete") & F.col("part.kind").isin(list(WEAK)))
            .groupBy("id", "text_key").agg(F.collect_set("part").alias("linked")))


def _kept(kind: str) -> Column:
    """Spans of one kind in their final form, without values that are too short."""
    spans = F.col(f"__{kind}")
    if kind == "assign":
        spans = F.filter(spans, lambda s: s["text"].rlike(
            rf"""[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{{{LEAST_VALUE},}}$"""))
    rank = [*STRONG, *WEAK].index(kind)
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        s["text"].alias("text")))


def redacted(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span that ``find_secrets`` reports for them replaced by ``mark``."""
    kept = secrets.where(F.size("spans") > 0).select(
        F.col(id_col).alias("__id"), F.col("text_key").alias("__key"), F.col("spans").alias("__spans")
    ).dropDuplicates(["__id", "__key"])
    rows = docs.withColumn("__text_key", F.xxhash64(text_col))
    secret, clean = divided(rows, F.col("__text_key"), kept, "__key")
    joined = secret.join(kept, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__text_key") == F.col("__key")), "left")
    # Spans are in order of their starts and may overlap: what lies between the furthest end so far and the next start stays.
    cut = F.expr(f"""aggregate(__spans, named_struct('at', 0, 'out', cast(array() as array<string>)),
        (a, s) -> named_struct('at', greatest(a.at, s.end), 'out', if(s.start < a.at, a.out, array_append(a.out,
            concat(substring(`{text_col}`, a.at + 1, s.start - a.at), '{mark}')))),
        a -> concat(array_join(a.out, ''), substring(`{text_col}`, a.at + 1)))""")
    masked = joined.withColumn(text_col, F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(cut))
    return masked.select(docs.columns).unionByName(clean.select(docs.columns))
