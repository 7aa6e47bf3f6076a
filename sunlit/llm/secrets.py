"""Secrets in texts, told apart by who holds them.

Three shapes are always reported: a value assigned to a name such as ``password``
(``assign``), an access key id (``access``) and a long hexadecimal run (``hex``). Any other
long string that looks random is a mere candidate: tutorials and copied code spread such
strings over many owners, a real credential stays with its own. So every value found is
counted over the distinct repositories and owners of the whole corpus, and a candidate is
reported (``owned``) only where few hold it. The same counts tell for every finding whether
it looks live or is a widely copied example.

All work is done by DataFrame functions. Texts are read once; what is found in them is
stored without the text, and only that is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run of 20 or more characters with both letters and digits.
_RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
_ACCESS, _HEX = r"AKIA[A-Z0-9]{12,}", r"[0-9a-f]{32,}"
#: Kind, pattern, the group that holds the value, and the value's least length.
_KINDS = (
    ("assign", _ASSIGN, 2, 8),
    ("access", _ACCESS, 0, 16),
    ("hex", _HEX, 0, 32),
    # Assignments come first, so that their values are not found again.
    ("owned", f"{_ASSIGN}|({_RANDOM})", 3, 20),
)
KINDS = tuple(kind for kind, *_ in _KINDS)
_FINDING = "struct<start: long, kind: int, end: long, value: string>"
_BLOCK = 1000
#: Every value's counts are read in this many places, as one value may hold most findings.
_SALTS = 16


def _before(sizes: Column) -> Column:
    """The sum of the sizes before each one; in blocks, as an array is copied when it grows."""

    def grown(total: Column, out: Column, size: Column, added: Column) -> Column:
        return F.struct((total + size).alias("total"), F.concat(out, F.array(added)).alias("out"))

    none = F.lit(0).cast("long").alias("total")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")),
        lambda b: F.aggregate(
            F.slice(sizes, b * _BLOCK + 1, F.lit(_BLOCK)),
            F.struct(none, F.array().cast("array<long>").alias("out")),
            lambda got, size: grown(got["total"], got["out"], size, got["total"]),
        ),
    )
    joined = F.aggregate(
        blocks,
        F.struct(none, F.array().cast("array<array<long>>").alias("out")),
        lambda got, b: grown(got["total"], got["out"], b["total"], F.transform(b["out"], lambda at: at + got["total"])),
    )
    return F.flatten(joined["out"])


def _found(text: Column, kind: int) -> Column:
    """The findings of one kind, by start. Matches do not overlap; those with a short value are dropped."""
    _, pattern, group, least = _KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, match: (gap + F.length(match)).cast("long"))
    spans = F.zip_with(F.arrays_zip(_before(steps).alias("at"), between.alias("gap")), matches, lambda b, match: F.struct(b["at"].alias("at"), b["gap"].alias("gap"), match.alias("match")))
    values = F.transform(
        F.filter(spans, lambda s: s["match"].isNotNull()),
        lambda s: F.struct(
            (s["at"] + s["gap"]).alias("start"),
            F.lit(kind).alias("kind"),
            (s["at"] + s["gap"] + F.length(s["match"])).alias("end"),
            F.regexp_extract(s["match"], pattern, group).alias("value"),
        ),
    )
    kept = F.filter(values, lambda v: F.length(v["value"]) >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.array()).cast(f"array<{_FINDING}>")


def _random(value: Column) -> Column:
    """Of many different characters, and no access key id or hexadecimal run, which have kinds of their own."""
    varied = F.size(F.array_distinct(F.split(value, ""))) >= 12
    return varied & ~value.rlike(f"{_ACCESS}|{_HEX}")


def find_secrets(docs: DataFrame, owner: str | Column, repository: str | Column, text_col: str = "text", max_owners: int = 3, max_repositories: int = 10) -> DataFrame:
    """One row per document: its other columns as ``row``, and its ``findings`` by start and kind.

    A finding has ``kind`` (one of ``KINDS``), ``start`` and ``end`` in code points (end
    exclusive), how many ``owners`` and ``repositories`` hold its value, and ``live``: one
    owner has it, or at most ``max_owners`` in at most ``max_repositories``. A null owner or
    repository counts as one more. Texts that are null or empty have no findings; repeated
    rows keep their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    candidates = F.filter(_found(text, 3), lambda f: _random(f["value"]))
    found = F.concat(*(_found(text, kind) for kind in range(3)), F.when(text.rlike(_RANDOM), candidates).otherwise(F.array()))
    digests = F.transform(found, lambda f: F.struct(f["start"].alias("start"), f["kind"].alias("kind"), f["end"].alias("end"), F.sha2(f["value"], 256).alias("value")))
    as_column = [F.col(c) if isinstance(c, str) else c for c in (owner, repository)]
    holders = [c.alias(n) for c, n in zip(as_column, ("owner", "repository"))]
    scanned = saved(docs.select(F.monotonically_increasing_id().alias("at"), F.struct(*others).alias("row"), *holders, digests.alias("found")), "secrets")

    each = scanned.select("at", "owner", "repository", F.explode("found").alias("f")).select("at", "owner", "repository", "f.*")
    counts = each.groupBy("value").agg(F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct(F.struct("repository")).alias("repositories"))
    salted = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    few = (F.col("owners") == 1) | ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    told = each.withColumn("salt", F.pmod(F.hash("at"), F.lit(_SALTS))).join(salted, ["value", "salt"]).withColumn("live", few)
    finding = F.struct("start", "kind", "end", "owners", "repositories", "live")
    by_row = told.where(F.col("live") | (F.col("kind") < 3)).groupBy("at").agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform("findings", lambda f: F.struct(F.get(names, f["kind"]).alias("kind"), *(f[c].alias(c) for c in ("start", "end", "owners", "repositories", "live"))))
    empty = F.array().cast("array<struct<kind: string, start: long, end: long, owners: long, repositories: long, live: boolean>>")
    return scanned.select("at", "row").join(by_row, "at", "left").select("row", F.coalesce(named, empty).alias("findings"))
