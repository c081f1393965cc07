"""Finds credentials in texts: by their usual forms, and by how random a token looks.

The forms are assignments to names such as ``password``, access key ids and long hexadecimal strings.
Beyond these, every long token goes through a battery of tests for random text in its encoding: are
the characters equally frequent (chi-squared), do high and low ones alternate as often as they should
(runs), are neighbours unrelated (serial correlation), and are there no more small letters, capitals,
digits, common letters or changes between vowels and other characters than chance gives? How each result
is distributed for random text follows from encoding and length, so a single key is found in a corpus of
any size. Tokens are dismissed as ordinary so that at most ``FALSE_SHARE`` of the dismissed ones are
expected to be random (Benjamini-Hochberg); all others are reported.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.tables import documents, settled

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: In this order where two begin at one place.
KINDS = ["assign", "access", "hex", "random"]
#: A token that the battery tests.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
FALSE_SHARE = 0.01
#: Characters of each encoding, in the order of their values; the first that holds a whole token is inferred.
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = [
    _DIGITS,
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _UPPER,
    _LOWER,
    _UPPER + "234567",
    _DIGITS + _UPPER,
    _DIGITS + _LOWER,
    _UPPER + _LOWER,
    _UPPER + _LOWER + _DIGITS,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
    _UPPER + _LOWER + _DIGITS + "+/_=-",
]
#: Kinds of characters that ordinary text has more of; the last ones are about four fifths of its letters.
FREQUENT = [_LOWER, _UPPER, _DIGITS, "eainorstlchEAINORSTLCH"]
VOWELS = "aeiouAEIOU"
#: Results are normal deviates, counted in steps up to the worst one. Two tests look at both sides, the others at one.
TESTS, WORST, STEPS = 2 + (2 + len(FREQUENT)) / 2, 12, 20


def _literal(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _matches(kind: str, pattern: str, group: int = 0) -> str:
    """SQL for an array of ``(start, rank, end, kind, part)``, with ``part`` the given group of each match.

    What lies between the matches and the matches themselves add up to the positions.
    """
    p = _literal(pattern)
    return f"""if(text rlike {p}, aggregate(
        arrays_zip(split(text, {p}, -1), regexp_extract_all(text, {p}, 0), regexp_extract_all(text, {p}, {group})),
        struct(0 as at, cast(array() as array<struct<start:int,rank:int,end:int,kind:string,part:string>>) as found),
        (a, m) -> struct(a.at + length(m.`0`) + coalesce(length(m.`1`), 0) as at,
            if(m.`1` is null, a.found, array_append(a.found,
                struct(a.at + length(m.`0`) as start, {KINDS.index(kind)} as rank, a.at + length(m.`0`) + length(m.`1`) as end, '{kind}' as kind, m.`2` as part))) as found),
        a -> a.found), array())"""


def _count(text: str, characters: str) -> str:
    return f"(length({text}) - length(translate({text}, '{characters}', '')))"


def _score(token: str) -> str:
    """SQL for the largest of the battery's results, each about a standard normal deviate for random text."""
    more = []
    for characters in FREQUENT:
        share = f"({_count('t.alphabet', characters)} / double(length(t.alphabet)))"
        n = "length(t.token)"
        more.append(f"coalesce(({_count('t.token', characters)} - {n} * {share}) / nullif(sqrt({n} * {share} * (1 - {share})), 0D), 0D)")
    # Changes between vowels and others: neighbouring pairs share a character, so their changes are related.
    v = f"({_count('t.alphabet', VOWELS)} / double(length(t.alphabet)))"
    both, pairs = f"({v} * (1 - {v}))", "(length(t.token) - 1)"
    changes = f"(size(split(t.token, '(?<=[{VOWELS}])(?=[^{VOWELS}])|(?<=[^{VOWELS}])(?=[{VOWELS}])')) - 1)"
    spread = f"sqrt({pairs} * 2 * {both} * (1 - 2 * {both}) + 2 * ({pairs} - 1) * {both} * (1 - 4 * {both}))"
    changed = f"coalesce(({changes} - {pairs} * 2 * {both}) / nullif({spread}, 0D), 0D)"
    # Ordinary words have both more changes and more common letters, so the two are judged together.
    common, vowels = (f"({_count('t.alphabet', c)} / double(length(t.alphabet)))" for c in (FREQUENT[-1], "eaioEAIO"))
    related = f"2 * {pairs} * ({vowels} * (1 - {v}) + ({common} - {vowels}) * {v} - {common} * 2 * {both})"
    related = f"coalesce({related} / nullif({spread} * sqrt(length(t.token) * {common} * (1 - {common})), 0D), 0D)"
    more.append(f"({more[-1]} + {changed}) / sqrt(2 + 2 * {related})")
    alphabet = "case " + " ".join(
        f"when translate({token}, '{a}', '') = '' then '{a}'" for a in ENCODINGS
    ) + " end"
    return f"""transform(array(struct({alphabet} as alphabet, {token} as token)), t -> greatest({", ".join(more)},
        transform(array(struct(length(t.alphabet) as k, length(t.token) as n,
                transform(sequence(1, length(t.token)), i -> instr(t.alphabet, substr(t.token, i, 1)) - 1) as v)), s ->
            transform(array(struct(s.k as k, s.n as n, s.v as v,
                    aggregate(array_sort(s.v), struct(-1 as last, 0 as run, 0L as squares),
                        (a, x) -> struct(x as last, if(x = a.last, a.run + 1, 1) as run, a.squares + if(x = a.last, 2 * a.run + 1, 1) as squares),
                        a -> a.squares) as squares,
                    aggregate(s.v, struct(-1 as last, 0 as changes, 0 as high, 0D as sum, 0D as sum2, 0D as lagged),
                        (a, x) -> struct(x as last,
                            a.changes + int(a.last >= 0 and (a.last * 2 >= s.k) <> (x * 2 >= s.k)) as changes,
                            a.high + int(x * 2 >= s.k) as high, a.sum + x as sum, a.sum2 + double(x) * x as sum2,
                            a.lagged + if(a.last >= 0, double(a.last) * x, 0D) as lagged)) as m)), r ->
                greatest((cbrt(greatest(0D, r.squares * r.k / double(r.n) - r.n) / (r.k - 1)) - 1 + 2D / (9 * (r.k - 1))) / sqrt(2D / (9 * (r.k - 1))),
                    coalesce(abs(r.m.changes - 2D * r.m.high * (r.n - r.m.high) / r.n)
                        / nullif(sqrt(greatest(0D, 2D * r.m.high * (r.n - r.m.high) * (2D * r.m.high * (r.n - r.m.high) - r.n) / (double(r.n) * r.n * (r.n - 1)))), 0D), {WORST}D),
                    coalesce(abs(r.m.lagged - pow(r.m.sum, 2) / r.n) / nullif(r.m.sum2 - pow(r.m.sum, 2) / r.n, 0D) * sqrt(r.n), {WORST}D))
            )[0])[0]))[0]"""


def _limit(tokens: DataFrame) -> int:
    """The lowest step of tokens that are dismissed; there is a row for each step, whatever the size of the corpus."""
    counts = dict(tokens.groupBy("step").count().collect())
    total, dismissed, limit = sum(counts.values()), 0, WORST * STEPS + 1
    for step in sorted(counts, reverse=True):
        dismissed += counts[step]
        # The chance that any of the tests gives random text so high a result is at most the sum of theirs.
        if TESTS * math.erfc(step / STEPS / math.sqrt(2)) * total <= FALSE_SHARE * dismissed:
            limit = step
    return limit


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, secrets``, one row per row of ``docs``.

    ``secrets`` lists ``(start, rank, end, kind, part)`` by start and then rank; positions count characters and ``end`` is
    exclusive. Kinds are ``assign`` (``part`` is the value), ``access``, ``hex`` and ``random``; the last
    is given only where no other kind overlaps. Null and empty texts have no secrets. Rows that repeat
    an id are searched one by one.
    """
    found = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select(
            "doc_id",
            F.expr(f"filter({_matches('assign', ASSIGN, 2)}, m -> length(m.part) >= 8)").alias("assign"),
            F.expr(_matches("access", ACCESS)).alias("access"),
            F.expr(_matches("hex", HEX)).alias("hex"),
            F.expr(_matches("random", TOKEN)).alias("tokens"),
        )
        .select("doc_id", F.concat("assign", "access", "hex").alias("base"), "tokens")
        .withColumn("tokens", F.expr("filter(tokens, t -> not exists(base, b -> b.start < t.end and t.start < b.end))"))
        .withColumn("tokens", F.expr(f"""transform(tokens, t -> struct(t as span,
            int(greatest(0D, least({_score('t.part')}, {WORST}D)) * {STEPS}) as step))"""))
    )
    found = settled(found)
    limit = _limit(found.select(F.explode("tokens").alias("t")).select("t.step"))
    return found.select(
        "doc_id",
        F.expr(f"array_sort(concat(base, transform(filter(tokens, t -> t.step < {limit}), t -> t.span)))").alias("secrets"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document, counted by kind and listed as ``kind:start:end``."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    def of(condition: str) -> str:
        return f"filter(secrets, s -> s.kind {condition})"

    return find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *[F.expr(f"bigint(size({of(f"= '{k}'")}))").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.expr(listed(of("<> 'random'"))), 256).alias("base_sha256"),
        F.expr(listed("secrets")).alias("spans"),
    )
