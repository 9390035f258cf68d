"""Finding and redacting secrets by linking the parts of credentials, with SQL functions only.

A credential has up to three parts: an identifier, a secret and an endpoint. Some forms are strong
enough to report alone. A weak one, such as a user name or a random-looking word, is reported only
if a complementary part lies near it in the same scope, which an interval join decides. A scope
ends at a blank line or a ``[section]`` heading.

Texts in which nothing could be reported are recognised in the scan and are never shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    explode,
    expr,
    get,
    inline_outer,
    left,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from dockledger.llm.rows import wrap_with_row_id, evaluate_once, unwrap_rows
from dockledger.sources.scratch import materialize

# The most code points between two parts of one credential.
MAX_PAIR_DISTANCE = 200

# The roles that complete each other. A random-looking word beside a link is too common to count.
COMPLEMENTARY_ROLES = (
    ("secret", "identifier"),
    ("secret", "endpoint"),
    ("random", "identifier"),
)


class CredentialPattern(NamedTuple):
    """A form of part. Its span is the pattern's one group, with which each match must end."""

    name: str
    role: str
    pattern: str
    min_length: int = 1
    strong: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE = r"""([^\s"',;&<>\[\]]+)"""
_HOST = r"([A-Za-z0-9.-]++(?::[0-9]+)?)"
_URL_USER = r"[^\s:/@\[\]]++"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_WEAK_SECRET_NAME = (
    r"(?i:password|passwd|passphrase|pass|pwd|pw|pin|secret|token|key|auth)"
)
_ACCOUNT_NAME = (
    r"(?i:user_?name|user_?id|user|uid|login|account|client_?id|app_?id|key_?id)"
)
_HOST_NAME = r"(?i:hostname|host|server|endpoint)"
_MIXED_CHARS_LOOKAHEAD = (
    r"(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
)

# In the order in which findings that start together are listed.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        strong=True,
    ),
    CredentialPattern("access", "identifier", r"(AKIA[A-Z0-9]{16,})", strong=True),
    CredentialPattern("hex", "secret", r"([0-9a-f]{24,})", strong=True),
    CredentialPattern(
        "phrase",
        "secret",
        rf"(?<![A-Za-z]){_WEAK_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}",
        min_length=3,
    ),
    CredentialPattern(
        "opaque",
        "random",
        rf"(?<![A-Za-z0-9+/_-]){_MIXED_CHARS_LOOKAHEAD}([A-Za-z0-9+/_-]{{20,}}+=*+)",
    ),
    CredentialPattern(
        "url_password", "secret", rf"://(?:{_URL_USER})?:([^\s/@\[\]]++)(?=@)"
    ),
    CredentialPattern(
        "account",
        "identifier",
        rf"(?<![A-Za-z]){_ACCOUNT_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}",
    ),
    CredentialPattern("url_user", "identifier", rf"://({_URL_USER})(?=:[^\s/@]++@)"),
    CredentialPattern(
        "host",
        "endpoint",
        rf"(?<![A-Za-z]){_HOST_NAME}{_ASSIGNMENT_OPERATOR}{_HOST}(?!://)",
    ),
    CredentialPattern("url_host", "endpoint", rf"://(?:[^\s/@]++@)?{_HOST}"),
)
_SCOPE_END = CredentialPattern(
    "scope", "none", r"(\n[\x20\t\r]*+(?:\n|\[[\w\x20.-]++\](?=\r?\n)))"
)

# Every finding involves a secret or an identifier. Most of these follow a name and a separator, or
# stand before the @ of a URL. The name is read backwards from the separator, which is far cheaper
# than trying each name at each position. After many spaces it is not looked at.
_CREDENTIAL_NAME = f"{_WEAK_SECRET_NAME}|{_ACCOUNT_NAME}"
_PREFILTER_PATTERN = rf"""[:=](?://[^\s/@]*+@|(?<=(?:(?:{_CREDENTIAL_NAME})["']?\x20{{0,3}}|\x20{{4}}).))"""

_FINDINGS_SCHEMA = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(
    documents: DataFrame,
    reach: int = MAX_PAIR_DISTANCE,
    *,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add ``findings``: the ``kind``, ``start`` and ``end`` of each part found in the whole text.

    Positions are code points from 0, the end excluded. Those of an assignment are its value's,
    but with ``whole_assignments`` an ``assign`` finding starts where its name does.
    Matches of one kind are the leftmost that do not overlap. Findings are ordered by start and
    then as in `KINDS`. A null or empty text has none, and every row is scanned on its own.
    """
    suspects, others = _split_by_prefilter(documents)
    parts = _select_findings(suspects, reach)
    if whole_assignments:
        lead = when(_lookup_pattern_field("name") == "assign", col("lead")).otherwise(0)
        parts = parts.withColumn("start", col("start") - lead)
    names = array(*(lit(kind.name) for kind in CREDENTIAL_PATTERNS))
    listed = transform(
        sort_array(collect_list(struct("start", "kind", "end"))),
        lambda part: struct(get(names, part["kind"]), part["start"], part["end"]),
    ).cast(_FINDINGS_SCHEMA)
    found = parts.groupBy("row").agg(listed.alias("findings"))
    nothing = array().cast(_FINDINGS_SCHEMA)
    scanned = suspects.join(found, "row", "left")
    scanned = unwrap_rows(scanned, findings=coalesce("findings", nothing))
    return scanned.union(others.withColumn("findings", nothing))


def redact_secrets(
    documents: DataFrame, marker: str = "[REDACTED]", reach: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Put ``marker`` in ``text`` for each stretch that `find_secrets` covers. All else stays."""
    suspects, others = _split_by_prefilter(documents)
    earlier = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = when(col("start") > col("covered"), struct("covered", "start"))
    cuts = (
        _select_findings(suspects, reach)
        .withColumn("covered", F.max("end").over(earlier))
        .groupBy("row")
        .agg(
            F.min("start").alias("first"),
            collect_list(gap).alias("gaps"),
            F.max("end").alias("last"),
        )
    )
    text = col("given.text")
    tail = struct(
        col("last").alias("covered"), F.length(text).cast("long").alias("start")
    )

    def marked_gaps(wide: Column) -> Column:
        # At four bytes for each code point, a slice costs its own length and not the text's.
        def marked(gap: Column) -> Column:
            start = 4 * gap["covered"] + 1
            length = 4 * (gap["start"] - gap["covered"])
            kept = substr(wide, start.cast("int"), length.cast("int"))
            return decode(concat(encode(lit(marker), "UTF-32"), kept), "UTF-32")

        return array_join(transform(sort_array(array_append("gaps", tail)), marked), "")

    head = left(text, col("first").cast("int"))
    redacted = concat(head, evaluate_once(encode(text, "UTF-32"), marked_gaps))
    scanned = unwrap_rows(
        suspects.join(cuts, "row", "left"), text=coalesce(redacted, text)
    )
    return scanned.union(others)


def _split_by_prefilter(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may hold a finding, `numbered`, and the others."""
    text = col("text")
    cued = (
        text.contains("AKIA")
        | text.rlike(_PREFILTER_PATTERN)
        | text.rlike("[0-9a-f]{24}")
    )
    return wrap_with_row_id(documents.filter(cued)), documents.filter(
        ~cued.eqNullSafe(True)
    )


def _extract_matches(text: Column, number: int, kind: CredentialPattern) -> Column:
    """Each match's ``advance`` from the last one's end, and its span's ``lead`` and ``length``."""
    pattern = lit(kind.pattern)
    pieces = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, 1).alias("span"),
    )
    return transform(
        F.filter(pieces, lambda piece: piece["match"].isNotNull()),
        lambda piece, index: struct(
            lit(number).alias("kind"),
            index.alias("index"),
            (F.length(piece["gap"]) + F.length(piece["match"])).alias("advance"),
            (F.length(piece["match"]) - F.length(piece["span"])).alias("lead"),
            F.length(piece["span"]).alias("length"),
        ),
    )


def _lookup_pattern_field(field: str) -> Column:
    return get(
        array(
            *(lit(getattr(kind, field)) for kind in (*CREDENTIAL_PATTERNS, _SCOPE_END))
        ),
        "kind",
    )


def _extract_candidates(suspects: DataFrame) -> DataFrame:
    """Every candidate part's ``row``, ``scope``, ``kind``, ``start``, ``end`` and ``lead``."""
    matches = [
        _extract_matches(col("given.text"), *each)
        for each in enumerate((*CREDENTIAL_PATTERNS, _SCOPE_END))
    ]
    of_kind = Window.partitionBy("row", "kind").orderBy("index")
    of_text = Window.partitionBy("row").orderBy("start")
    return (
        suspects.select("row", inline_outer(concat(*matches)))
        .repartition("row")
        .withColumn("end", F.sum("advance").over(of_kind))
        .filter(col("length") >= _lookup_pattern_field("min_length"))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope", count_if(col("kind") == len(CREDENTIAL_PATTERNS)).over(of_text)
        )
        .filter(col("kind") < len(CREDENTIAL_PATTERNS))
        .select("row", "scope", "kind", "start", "end", "lead")
    )


def _select_findings(suspects: DataFrame, reach: int) -> DataFrame:
    """The strong parts, and the weak ones that have a partner and are not already reported."""
    parts = materialize(_extract_candidates(suspects))
    parts = parts.withColumns(
        {field: _lookup_pattern_field(field) for field in ("role", "strong")}
    )

    def binned(rows: DataFrame, margin: int) -> DataFrame:
        width = max(reach, 1)
        bins = f"sequence(greatest(start - {margin}, 0) div {width}, (end + {margin}) div {width})"
        return rows.withColumn("bin", explode(expr(bins)))

    weak = binned(parts.filter("NOT strong"), reach).alias("a")
    near = binned(parts, 0).alias("b")
    beside = expr(
        "a.row = b.row AND a.scope = b.scope AND a.bin = b.bin"
        f" AND b.start <= a.end + {reach} AND a.start <= b.end + {reach}"
        " AND (b.start >= a.end OR a.start >= b.end)"
    )
    pairings = [
        "+".join(roles)
        for pair in COMPLEMENTARY_ROLES
        for roles in (pair, reversed(pair))
    ]
    completes = concat_ws("+", "a.role", "b.role").isin(pairings)
    linked = weak.join(near, beside & completes, "left_semi").drop("bin")
    turn = row_number().over(Window.partitionBy("row", "start", "end").orderBy("kind"))
    return (
        parts.filter("strong")
        .unionByName(linked)
        .repartition("row")
        .withColumn("turn", turn)
        .filter("strong OR turn = 1")
        .select("row", "kind", "start", "end", "lead")
    )
